"""Detect mentions of personal data (PII) and resolve each one to an entity."""

from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, named_struct
from tallyhouse.llm.names import GENDER_OF_NAME, GENDER_OF_TITLE, PARTICLES

# In scripts written without spaces between words, tokens are delimited by a change of script.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}ー]"
_SPACED = rf"[A-Za-z0-9[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]]"
_WORD_START = f"(?<![A-Za-z0-9])(?>(?<= )|(?<!{_SPACED}))"
_TOKEN = f"(?:{_SPACED}++|(?<!{_UNSPACED}){_UNSPACED}++)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
# A local part over the usual 64 characters is matched only from its start, to keep the scan linear.
_EMAIL = (
    rf"(?={_LOCAL_PART_CHAR}{{1,64}}+[@{_LOCAL_PART_CHAR}])"
    rf"(?:(?={_LOCAL_PART_CHAR}{{1,64}}+@)|(?<![\p{{L}}\p{{N}}][._%+-]{{1,8}}))"
    rf"{_TOKEN}(?:[._%+-]{{1,8}}+{_TOKEN})*+[._%+-]*+@"
    rf"(?:{_TOKEN}(?:-++{_TOKEN})*+\.){{1,126}}(?=\p{{L}}{{2}}){_TOKEN}"
)

# Patterns for numeric identifiers by kind, in order of precedence.
NUMBER_PATTERNS = {
    "card": r"(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![A-Za-z]*+\d)",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": (
        r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d)(?!\d)"
    ),
}
NAME_KINDS = ("given_name", "family_name", "initial")
KINDS = ("email", *NUMBER_PATTERNS, *NAME_KINDS)

_STRUCTURED = rf"{_EMAIL}|(?=[\d+(])(?:{'|'.join(NUMBER_PATTERNS.values())})"
_COUNTRY_CODE = r"^\+(?:[17]|\d{2,3}(?=\D)|\d{2})"

_CAPITALIZED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{LC}*+(?:-\p{Lu}\p{LC}++)*+"
_CAPITALS = r"(?:\p{Lu}['’])?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)*+(?!\p{Ll})"
_PARTICLES_OR_INITIALS = rf"(?:(?:{'|'.join(PARTICLES)})[ -]|\p{{Lu}}\. ?){{0,8}}+"


class EntityDetector:
    """Detects structured PII by regex, and person names by a leading title or given name.

    A name either follows a title or starts with a known given name, and spans the whole run of
    capitalized words, initials and particles. An all-caps name cannot be distinguished from the text
    after it, so it ends one word after its given names. Once a name is detected, every occurrence of
    its words in the same text counts as a mention.

    Args:
        given_names: additional given names, each mapped to ``female``, ``male`` or None.
    """

    def __init__(self, given_names: Mapping[str, str | None] | None = None):
        known_names = {**(given_names or {}), **GENDER_OF_NAME}
        if invalid_names := [
            name for name in known_names if not name.replace("-", "").isalpha()
        ]:
            raise ValueError(
                f"a given name must be one word, unlike {invalid_names[0]!r}"
            )
        self._genders = {
            word.lower(): gender
            for word, gender in (known_names | GENDER_OF_TITLE).items()
        }
        given = _build_alternation(known_names)
        title = _build_alternation(GENDER_OF_TITLE)
        word = rf"(?!{title}\.? \p{{Lu}}){_CAPITALIZED}"
        all_caps = f"(?:{_CAPITALIZED}|{_CAPITALS})(?: {given}){{0,3}} {_PARTICLES_OR_INITIALS}{_CAPITALS}"
        self._full_name = (
            rf"(?=\p{{Lu}}[\p{{LC}}-]{{1,64}}+\.? {_PARTICLES_OR_INITIALS}\p{{Lu}})"
            rf"(?:(?:{title}\.? ){{1,3}}|(?={given} {_PARTICLES_OR_INITIALS}(?:{_CAPITALIZED}|{_CAPITALS})))"
            rf"({_PARTICLES_OR_INITIALS}(?:{all_caps}|{_CAPITALIZED}|{_CAPITALS})(?: {_PARTICLES_OR_INITIALS}{word})*+)"
        )

    def has_mentions(self, text: Column) -> Column:
        """Return whether the text contains a match for ``mention_pattern``."""
        return text.rlike(f"{_WORD_START}(?:{_STRUCTURED}|{self._full_name})")

    def name_parts(self, text: Column) -> Column:
        """Extract each ``word`` of each name, with an ``is_last`` flag and the person's ``gender``.

        Gender is inferred from the title, falling back to a known given name.
        """

        def split_name(name: Column) -> Column:
            def annotate_words(words: Column) -> Column:
                last_index = F.size(words) - 1
                return F.transform(
                    words,
                    lambda word, i: named_struct(
                        word=word, is_last=i == last_index, gender=gender
                    ),
                )

            word_genders = F.transform(
                F.split(F.lower(name), r"[ .]+"), self._gender_of
            )
            gender = F.get(F.array_compact(word_genders), 0)
            without_title = F.regexp_extract(name, self._full_name, 1)
            return let(
                F.regexp_extract_all(without_title, word_pattern, 0), annotate_words
            )

        word_pattern = F.lit(f"{_CAPITALIZED}|{_CAPITALS}")
        names = F.regexp_extract_all(text, F.lit(_WORD_START + self._full_name), 0)
        return F.flatten(F.transform(F.array_distinct(names), split_name))

    def _gender_of(self, word: Column) -> Column:
        def match_gender(target_gender: str) -> Column:
            names = [
                name
                for name, gender in self._genders.items()
                if gender == target_gender
            ]
            return F.when(word.rlike(f"^{_build_alternation(names)}$"), target_gender)

        return F.coalesce(match_gender("female"), match_gender("male"))


def mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches all mentions in a text, given the words of its detected names."""
    variants = F.transform(
        name_words, lambda word: F.array(word, F.upper(word), F.initcap(word))
    )
    longer_first = F.sort_array(F.array_distinct(F.flatten(variants)), asc=False)
    word_pattern = F.concat(
        F.lit("(?:"), F.concat_ws("|", longer_first, F.lit(r"(?!))(?!\p{LC})"))
    )
    initial_pattern = F.lit(rf"|\p{{Lu}}(?=\. ?{_PARTICLES_OR_INITIALS}")
    return F.concat(
        F.lit(f"{_WORD_START}(?:{_STRUCTURED}|"),
        word_pattern,
        initial_pattern,
        word_pattern,
        F.lit("))"),
    )


def normalize_mention(mention: Column) -> Column:
    """Normalize a mention to its entity ``kind`` and canonical ``value``.

    Email addresses and names are case-insensitive, and numbers are compared by their digits without
    a country code. A standalone word is classified as a family name unless it is a common given name.
    """

    def build_entity(kind: Column) -> Column:
        digits = F.regexp_replace(mention, rf"{_COUNTRY_CODE}|\D", "")
        value = F.when(kind == "email", F.lower(mention)).when(
            is_digit_string(kind), digits
        )
        return named_struct(kind=kind, value=value.otherwise(F.initcap(mention)))

    kind = F.when(mention.contains("@"), "email").when(
        F.length(mention) == 1, "initial"
    )
    for name, pattern in NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^{pattern}$"), name)
    kind = kind.when(F.initcap(mention).isin(*GENDER_OF_NAME), "given_name")
    return let(kind.otherwise("family_name"), build_entity)


def is_digit_string(kind: Column) -> Column:
    """Return whether entities of this kind are identified by their digits, ignoring separators."""
    return kind.isin("card", "ssn", "phone")


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation of the words and their uppercase forms, grouped by first letter."""
    variants = sorted({variant for word in words for variant in (word, word.upper())})
    branches = (
        f"{letter}(?:{'|'.join(word[1:] for word in group)})"
        for letter, group in groupby(variants, lambda word: word[0])
    )
    return f"(?:{'|'.join(branches)})"
