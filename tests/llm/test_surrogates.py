"""All people, addresses and numbers in these tests are synthetic."""

import re

import pytest

from tallyhouse.llm import surrogates
from tallyhouse.llm.names import GIVEN_NAMES
from tallyhouse.llm.surrogates import pseudonymize, replace_entities
from tallyhouse.sources.files import list_names
from tallyhouse.workspace import get_shared_folder
from tests.llm.support import CLASHING_NAMES, make_text, with_clashing_columns
from tests.support import collect_rows, stop_before_call

KEY = "made-up key"
TEXTS = {
    "names": "Dr. Anna Schmidt met Peter Schmidt. Later Anna called Mr. Okafor; Schmidt left.",
    "elsewhere": "Ms. Schmidt",
    "scripts": "Ольга Петрова и Иван Петров; Ελένη Νικολάου",
    "emails": "Jo.Doe7@Mail.example.com, jo.doe7@mail.example.com, ян.李@mail.example.com.",
    "phones": "+1 (504) 555-0123 / 504.555.0123 / +15045550123 / +44 20 7946 0000",
    "cards": "4111 1111 1111 1111 / 4111111111111111 / 0595765450607129",
    "others": "(10.200.3.45) 123-45-6789",
    "unlisted": "Mrs. Zelda Jones and Mr. Yorick de la Vega; Dr. Zelda Jones. Later Zelda left.",
    "middles": "John F. Kennedy met Mary Ann Smith and Prof. J.R. O'Neil-Hart. Plan F. failed.",
    "supplied": "Barack Obama told JOHN SMITH THE NEWS, and Smith left.",
    "unspaced": "请致电555-123-4567或地址192.168.1.20请联系zhang@example.com谢谢Anna Schmidt女士",
    "long": f"Write to...{'x' * 70}@example.com today",
    "clean": "Anna left. Version 1.2.3.4.5 of 2024-01-31, 999.1.1.1, a@b, 12345678901234567890.",
}


@pytest.fixture(scope="module")
def rewritten(corpus, frame):
    given_names = frame(
        "name string, gender string", [("Barack", "male"), (None, None)] * 2
    )
    result_df = replace_entities(corpus(TEXTS.values()), KEY, given_names)
    return dict(
        zip(TEXTS, (text for _, text in collect_rows(result_df, "doc_id", "text")))
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def is_given_name(name, script, gender):
    return name in GIVEN_NAMES[script, gender].split()


def test_name_surrogates_are_consistent_and_preserve_gender(rewritten):
    pattern = r"Dr\. (\w+) (\w+) met (\w+) \2\. Later \1 called Mr\. (\w+); \2 left\."
    female_name, surname, male_name, other_surname = re.fullmatch(
        pattern, rewritten["names"]
    ).groups()
    assert is_given_name(female_name, "Latin", "female") and is_given_name(
        male_name, "Latin", "male"
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                other_surname,
                "Anna",
                "Schmidt",
                "Peter",
                "Okafor",
            }
        )
        == 8
    )
    assert rewritten["elsewhere"] == f"Ms. {surname}"


def test_name_surrogates_preserve_script_and_gendered_suffixes(rewritten):
    pattern = r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов; (\w+) [Α-Ω][α-ω]+ου"
    first, second, third = re.fullmatch(pattern, rewritten["scripts"]).groups()
    assert is_given_name(first, "Cyrillic", "female") and is_given_name(
        second, "Cyrillic", "male"
    )
    assert is_given_name(third, "Greek", "female")
    assert set(rewritten["scripts"].split()) & set(TEXTS["scripts"].split()) == {"и"}


def extract_replaced_groups(rewritten, case, pattern):
    """Return the regex groups from the rewritten text, asserting none is a token in the original."""
    groups = re.fullmatch(pattern, rewritten[case]).groups()
    assert not set(groups) & set(re.findall(r"[A-Za-z]{2,}|[\d.-]+", TEXTS[case]))
    return groups


def test_infers_gender_of_unknown_given_name_from_title(rewritten):
    pattern = r"Mrs\. (\w+ra) (\w+) and Mr\. (\w+ro) de la (\w+); Dr\. \1 \2\. Later \1 left\."
    assert len(set(extract_replaced_groups(rewritten, "unlisted", pattern))) == 4


def test_replaces_full_names_with_initials_and_middle_names(rewritten):
    pattern = r"(\w+) ([^F])\. (\w+) met (\w+) (\w+ra) (\w+) and Prof\. ([^J])\.([^R])\. (\w+)\. "
    male_name, _, _, female_name, *_ = extract_replaced_groups(
        rewritten, "middles", pattern + r"Plan F\. failed\."
    )
    assert is_given_name(male_name, "Latin", "male") and is_given_name(
        female_name, "Latin", "female"
    )


def test_detects_custom_and_uppercase_names(rewritten):
    pattern = r"(\w+ro) (\w+) told ([^a-z ]+) ([A-Z]+) THE NEWS, and (\w+) left\."
    *_, given_name, upper_surname, surname = extract_replaced_groups(
        rewritten, "supplied", pattern
    )
    assert upper_surname == surname.upper() and rewritten["middles"].upper().startswith(
        f"{given_name} "
    )


def test_script_change_is_an_entity_boundary(rewritten):
    pattern = r"请致电([\d-]{12})或地址([\d.]{12})请联系([a-z]{5})@([a-z]{7})\.com谢谢(\w+) (\w+)女士"
    extract_replaced_groups(rewritten, "unspaced", pattern)


def test_replaces_email_with_long_local_part(rewritten):
    extract_replaced_groups(
        rewritten, "long", r"Write \w\w\.\.\.([a-z]{70})@([a-z]{7})\.com today"
    )


def test_failed_run_cleans_up_table_of_original_values(spark, corpus):
    before = list_names(spark, get_shared_folder(spark))
    with stop_before_call(surrogates, "store", 0):
        replace_entities(corpus([TEXTS["emails"]]), KEY)
    assert list_names(spark, get_shared_folder(spark)) == before


def test_long_near_matches_are_scanned_in_linear_time(corpus):
    texts = [unit * 200_000 for unit in ("a.", "李", "李.", "Ab ", "Ab-", "A. ", "de ")]
    assert collect_rows(replace_entities(corpus(texts), KEY), "doc_id", "text") == list(
        enumerate(texts)
    )


def test_email_surrogates_preserve_format_and_map_domains_consistently(rewritten):
    mixed_case, lowercase, non_latin = rewritten["emails"].removesuffix(".").split(", ")
    assert re.fullmatch(
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com", mixed_case
    )
    assert (
        lowercase == mixed_case.lower()
        and "doe" not in lowercase
        and "example" not in lowercase
    )
    assert re.fullmatch(rf"[а-я]{{2}}\.[一-龥]@{lowercase.split('@')[1]}", non_latin)


def test_number_surrogates_are_consistent_and_preserve_format(rewritten):
    pattern = r"\+1 \((\d{3})\) (\d{3})-(\d{4}) / \1\.\2\.\3 / \+1\1\2\3 / \+44 \d\d \d{4} \d{4}"
    assert "".join(re.fullmatch(pattern, rewritten["phones"]).groups()) != "5045550123"
    grouped, plain, invalid = rewritten["cards"].split(" / ")
    assert grouped.split() == re.findall("....", plain) and plain != "4111111111111111"
    assert passes_luhn(plain) and not passes_luhn(invalid)
    pattern = r"\(\d\d\.(1\d\d|2[0-5]\d)\.\d\.\d\d\) \d{3}-\d\d-\d{4}"
    assert re.fullmatch(pattern, rewritten["others"])
    assert not set(rewritten["others"].split()) & set(TEXTS["others"].split())


def test_text_without_pii_is_unchanged(rewritten):
    assert rewritten["clean"] == TEXTS["clean"]


def test_surrogates_depend_on_the_key_and_not_on_the_rest_of_the_corpus(
    corpus, rewritten
):
    documents = corpus([TEXTS["phones"]])
    assert collect_rows(replace_entities(documents, KEY), "text") == [
        (rewritten["phones"],)
    ]
    assert collect_rows(replace_entities(documents, "another"), "text") != [
        (rewritten["phones"],)
    ]
    with pytest.raises(ValueError, match="key"):
        replace_entities(documents, "")


def test_surrogates_stay_unique_when_same_length_values_are_exhausted(
    corpus, monkeypatch
):
    monkeypatch.setattr(surrogates, "SAME_LENGTH_ATTEMPTS", 2)
    originals = [".".join(str(number)) for number in range(1000, 7000)]
    replacements = [
        text
        for (text,) in collect_rows(replace_entities(corpus(originals), KEY), "text")
    ]
    assert len(set(replacements) - set(originals)) == len(originals)
    assert 2000 < sum(len(text) == 7 for text in replacements) <= 4000


def test_handles_edge_case_rows_and_preserves_extra_columns(frame):
    long_text = f"{make_text(1, 1000)} " * 200
    rows = [(None, "a@b.org", 0)] * 2 + [
        (1, None, 3),
        (1, "", 0),
        (2, f"{long_text}a@b.org", 0),
    ]
    documents = with_clashing_columns(
        frame("doc_id bigint, text string, n_chars bigint", rows)
    )
    result = pseudonymize(documents, KEY)
    assert result.dtypes == documents.dtypes
    actual = collect_rows(result)
    address = actual[0][1]
    assert address != "a@b.org"
    assert [row[:3] for row in actual] == [
        *[(None, address, 7)] * 2,
        *rows[2:4],
        (2, long_text + address, len(long_text) + 7),
    ]
    assert {row[3:] for row in actual} == {
        tuple(f"own {name}" for name in CLASHING_NAMES)
    }


def test_empty_table(corpus):
    assert collect_rows(replace_entities(corpus([]), KEY)) == []
