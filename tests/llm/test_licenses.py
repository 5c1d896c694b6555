import random
import textwrap

import pytest

from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.licenses import LicenseScanner, find_licenses
from tests.llm.support import assert_ignores_other_columns, make_text
from tests.support import collect_rows

SCANNER = LicenseScanner(TEMPLATES)
MIT = " ".join(TEMPLATES[0].text.split())
NON_LICENSE_TEXT = (
    "This is a copy of the program that you may use at the option of any person, and it is not "
    "in the form of version 3 of the documentation. A driving license is required under the law. "
)


def licenses(text):
    return [notice[0] for notice in SCANNER.notices(text)]


@pytest.mark.parametrize(
    "around",
    ["", make_text(1, 200), NON_LICENSE_TEXT * 3],
    ids=["alone", "noise", "talk"],
)
def test_each_template_matches_only_its_own_license(around):
    for template in TEMPLATES:
        comment = textwrap.fill(
            " ".join(template.text.split()), 60, subsequent_indent=" * "
        )
        text = f"{around}\n{comment.upper()}\n{around}"
        ((name, start, end, _, coverage, differences),) = SCANNER.notices(text)
        assert (name, coverage, differences) == (template.license, 1, [])
        assert text[start:end] == comment.upper().rstrip(".")


def test_reports_exact_wording_differences():
    modified = MIT.replace("and/or sell", "but not sell").replace("merge, ", "")
    modified = modified.replace("conditions:", "conditions: Be kind to otters.")
    ((name, *_, differences),) = SCANNER.notices(modified)
    assert name == "MIT"
    assert differences == [
        ("merge", ""),
        ("and or", "but not"),
        ("", "be kind to otters"),
    ]


def test_ignores_license_mentions_and_partial_matches():
    assert licenses(NON_LICENSE_TEXT) == []
    assert licenses("Licensed under the Apache License, Version 1.1.") == []
    assert licenses("The MIT License is short.") == []
    assert licenses(MIT[: len(MIT) // 2]) == []


def test_finds_adjacent_notices_in_order():
    text = f"All rights reserved. Licenced under CC BY-NC 4.0.\n{MIT} Released under CC BY-SA 3.0"
    expected = ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0", "MIT", "CC-BY-SA-3.0"]
    assert licenses(text) == expected
    assert licenses(f"{text}\n" * 40) == expected * 40


def test_matches_and_validates_custom_templates(corpus):
    template = Template(
        "LicenseRef-House", "Use needs written permission of the house", ("house",)
    )
    result = find_licenses(
        corpus(["Use needs written permission from the house."]), [template]
    )
    assert collect_rows(result, "notices.differences") == [([[("of", "from")]],)]
    with pytest.raises(ValueError, match="must match"):
        LicenseScanner([template._replace(text="Ask the house first")])


def test_handles_edge_case_rows(corpus):
    line = "Released under the MIT License"
    long_text = f"{make_text(1, 1000)} " * 300 + f"😀 {line}"
    documents = corpus([(1, None), (1, ""), (2, long_text), (None, line), (None, line)])
    result = find_licenses(documents).selectExpr(
        "doc_id", "notices.license", "notices.end"
    )
    assert collect_rows(result) == [
        *[(None, ["MIT"], [len(line)])] * 2,
        *[(1, [], [])] * 2,
        (2, ["MIT"], [len(long_text)]),
    ]
    assert collect_rows(find_licenses(corpus([]))) == []
    assert_ignores_other_columns(find_licenses, corpus([line, None]))


def make_non_license_text(rng, n_sentences):
    """Generate synthetic sentences that contain legal terms but no license notice."""
    subjects = (
        "The author|Any person|This foundation|A copyright holder|Our public program"
    )
    verbs = (
        "may copy|did not publish|must retain|is free to sell|will obtain|has to modify"
    )
    objects = "the source code|a later version|these rights|written permission|a driving license"
    endings = "without charge|under other terms|for any purpose|as provided above|in binary form"
    parts = [choices.split("|") for choices in (subjects, verbs, objects, endings)]
    return "".join(" ".join(map(rng.choice, parts)) + ". " for _ in range(n_sentences))


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("Released under the MIT License", "MIT"),
        ("All rights reserved", "LicenseRef-All-Rights-Reserved"),
    ],
)
def test_finds_one_line_notices_at_any_offset(line, name):
    rng = random.Random(3)
    for _ in range(300):
        prefix, suffix = (
            make_non_license_text(rng, rng.randrange(60)) for _ in range(2)
        )
        actual = [notice[:3] for notice in SCANNER.notices(f"{prefix}{line}. {suffix}")]
        end = len(prefix) + len(line)
        assert actual == [(name, end - len(line.removeprefix("Released ")), end)]


def test_finds_notice_after_partial_match():
    assert licenses(
        "Not licensed under the MIT name. Released under the MIT License."
    ) == ["MIT"]


def test_matches_template_without_required_phrases():
    template_text = "Redistribution needs written permission of the house"
    scanner = LicenseScanner([Template("LicenseRef-House", template_text, ())])
    for word in template_text.split():
        ((*_, coverage, _),) = scanner.notices(template_text.replace(word, "otter"))
        assert coverage == 6 / 7


MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
    "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
)


@pytest.mark.parametrize(
    "clause",
    ["", "the software shall be used for good not evil", make_text(1, 100)],
    ids=["verbatim", "json", "long"],
)
def test_compares_full_license_including_disclaimer(clause):
    text = f"{MIT} {clause}. {MIT_DISCLAIMER}"
    ((name, start, end, _, coverage, differences),) = SCANNER.notices(text)
    assert (name, start, end, coverage) == ("MIT", 0, len(text), 1)
    assert differences == ([("", clause)] if clause else [])


def test_adjacent_licenses_keep_their_own_disclaimers():
    full_license = f"{MIT} {MIT_DISCLAIMER}."
    # Synthetic edit, not a real license variant.
    modified = full_license.replace("IN NO EVENT", "IN EVERY EVENT")
    differences = [
        notice[-1]
        for notice in SCANNER.notices(f"{MIT} {modified} {full_license} {MIT} " * 3)
    ]
    assert differences == [[], [("no", "every")], [], []] * 3


@pytest.mark.parametrize(
    ("name", "ending"),
    [
        ("ISC", "USE OR PERFORMANCE OF THIS SOFTWARE."),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE."),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE."),
        ("Apache-2.0", "limitations under the License."),
        ("MPL-2.0", "mozilla.org/MPL/2.0"),
        ("Unlicense", "unlicense.org"),
        ("GPL-3.0-or-later", "gnu.org/licenses"),
    ],
)
def test_templates_are_not_truncated(name, ending):
    texts = [
        " ".join(template.text.split())
        for template in TEMPLATES
        if template.license == name
    ]
    assert any(text.endswith(ending) for text in texts)


def test_finds_spdx_tags_and_notices_without_legal_terms(corpus):
    tags = [
        f"// SPDX-License-Identifier: {name}" for name in ("MIT", "GPL-2.0-or-later")
    ]
    result = find_licenses(
        corpus(["Released under CC BY-SA 4.0", *tags, "CC BY-SA 4.0 is long"])
    )
    license_names = [
        names for _, names in collect_rows(result, "doc_id", "notices.license")
    ]
    assert license_names == [["CC-BY-SA-4.0"], ["MIT"], ["GPL-2.0-or-later"], []]


def patch_constant_reductions(monkeypatch, value):
    monkeypatch.setattr(
        "tallyhouse.llm.licenses._reductions", lambda _, items: [value] * len(items)
    )


def test_compression_selects_candidates_with_fallback_only_for_one_line_notices(
    monkeypatch,
):
    text = f"{MIT} All rights reserved."
    assert [notice[3] > 0.5 for notice in SCANNER.notices(text)] == [True, True]
    patch_constant_reductions(monkeypatch, 0)
    assert [notice[::3] for notice in SCANNER.notices(text)] == [
        (licenses(text)[0], None)
    ]
    assert licenses(text) == ["LicenseRef-All-Rights-Reserved"]


def test_notices_match_exhaustive_template_comparison(monkeypatch):
    def perturb_template(template):
        """Randomly replace words in the template to create a synthetic license variant."""
        edit_rate = rng.choice([0, 0.05, 0.1, 0.15])
        return " ".join(
            "otter" if rng.random() < edit_rate else w for w in template.text.split()
        )

    def scan_texts():
        return [
            [notice[:3] + notice[4:] for notice in SCANNER.notices(text)]
            for text in texts
        ]

    rng = random.Random(12)
    texts = [
        make_non_license_text(rng, rng.randrange(8)).join(
            f" {perturb_template(t)} " for t in sample
        )
        for sample in ([template, *rng.sample(TEMPLATES, 2)] for template in TEMPLATES)
    ]
    actual = scan_texts()
    patch_constant_reductions(monkeypatch, 1)
    assert actual == scan_texts() and sum(map(len, actual)) > 2 * len(texts)
