"""Templates for the published text of common licenses and their one-line notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """The reference text of a license notice.

    Attributes:
        license: the SPDX license identifier.
        essential: required phrases that distinguish it from similar templates and must appear
            unchanged.
    """

    license: str
    text: str
    essential: tuple[str, ...]


_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""

_APACHE_ENDING = """
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""

_MOZILLA_ENDING = " http://mozilla.org/MPL/2.0"

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software"""

_UNLICENSE_ENDING = """
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
    authors of this software dedicate any and all copyright interest in the software to the public
    domain. We make this dedication for the benefit of the public at large and to the detriment of
    our heirs and successors. We intend this dedication to be an overt act of relinquishment in
    perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE
    IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
    NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
    OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
    http://unlicense.org"""

_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version."""

_GNU_DISCLAIMER = """
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the {name} for more details."""

_GNU_URL_NOTICE = """
    You should have received a copy of the {name} along with this program. If not, see
    https://www.gnu.org/licenses"""

_GNU_POSTAL_NOTICE = """
    You should have received a copy of the {name} along with this program; if not, write to the Free
    Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""

_GNU_VARIANTS = (
    _GNU,
    _GNU + _GNU_DISCLAIMER,
    _GNU + _GNU_DISCLAIMER + _GNU_URL_NOTICE,
    _GNU + _GNU_DISCLAIMER + _GNU_POSTAL_NOTICE,
    (_GNU + _GNU_DISCLAIMER + _GNU_POSTAL_NOTICE).replace("program", "library"),
)

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices.
_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"{identifier}-only", f"the {name}, version {version}")
        for identifier, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{terms}-{version}", name)
        for terms, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for name in (
            f"CC {terms} {version}",
            f"a Creative Commons {full_name} {version}",
        )
    ),
]

# Documents often quote only a license's opening, so each gets a short and a full template.
_OPENINGS_AND_ENDINGS = (
    (Template("MIT", _MIT, ("without restriction",)), _MIT_DISCLAIMER),
    (Template("ISC", _ISC, ("with or without fee",)), _ISC_DISCLAIMER),
    (Template("BSD-2-Clause", _BSD, ("in binary form",)), _BSD_DISCLAIMER),
    (
        Template(
            "BSD-3-Clause",
            _BSD + _BSD_THIRD_CLAUSE,
            ("in binary form", "endorse or promote"),
        ),
        _BSD_DISCLAIMER,
    ),
    (Template("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)), _APACHE_ENDING),
    (
        Template("MPL-2.0", _MOZILLA, ("Mozilla Public License, v. 2.0",)),
        _MOZILLA_ENDING,
    ),
    (
        Template("Unlicense", _UNLICENSE, ("free and unencumbered",)),
        "," + _UNLICENSE_ENDING,
    ),
)

_TEXT_TEMPLATES = (
    *(opening for opening, _ in _OPENINGS_AND_ENDINGS),
    *(
        opening._replace(text=opening.text + ending)
        for opening, ending in _OPENINGS_AND_ENDINGS
    ),
    *(
        Template(
            f"{identifier}-or-later",
            variant.format(name=name, version=version),
            (name, f"version {version}", "any later version"),
        )
        for identifier, (name, version) in _GNU_LICENSES.items()
        for variant in _GNU_VARIANTS
    ),
    *(
        Template(
            identifier,
            f"Licensed under {name}",
            (name.removeprefix("the ").lstrip("a "),),
        )
        for identifier, name in _NAMES
    ),
    Template(
        "LicenseRef-All-Rights-Reserved",
        "All rights reserved",
        ("All rights reserved",),
    ),
)

_SPDX_TAGS = {
    template.license: f"SPDX-License-Identifier: {template.license}"
    for template in _TEXT_TEMPLATES
}

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(Template(identifier, tag, (tag,)) for identifier, tag in _SPDX_TAGS.items()),
)
