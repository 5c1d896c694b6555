"""Pseudonymization of personal data (PII) with realistic surrogate values.

Each entity maps to one surrogate across the corpus, derived from a secret key, so all mentions of a
person, address or number stay consistent. Surrogates preserve the kind, script and format of the
original, and the gender of names. Each candidate is checked against all originals and all other
surrogates and regenerated on collision, so distinct entities stay distinct. Only built-in Spark
functions are used.
"""

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.entities import (
    NAME_KINDS,
    EntityDetector,
    normalize_mention,
    is_digit_string,
    mention_pattern,
)
from tallyhouse.llm.expressions import let, named_struct
from tallyhouse.llm.names import (
    ALPHABETS,
    GIVEN_NAMES,
    LETTER_RANGES,
    NAME_SYLLABLES,
    Syllables,
)
from tallyhouse.llm.storage import Store, steps, store
from tallyhouse.llm.tables import coalesce_text, text_columns
from tallyhouse.operators.joins import union_all

# After this many collisions, treat the entity's format as exhausted and generate longer surrogates.
SAME_LENGTH_ATTEMPTS = 8

# Custom given names are capped because they are embedded in a regex that every task holds.
MAX_GIVEN_NAMES = 20_000


def replace_entities(
    documents: DataFrame, key: str, given_names: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, rewritten ``text`` and ``surrogates`` (``kind`` and ``text``).

    Replaces email and IPv4 addresses, phone, card and social security numbers, and personal names.
    Texts without mentions, including null and empty ones, are unchanged, and duplicate rows are
    rewritten identically. If two entities generate the same surrogate, the smaller one keeps it.

    Args:
        key: the secret used to derive surrogates. Its digest appears in Spark query plans, so keep
            event logs as private as the key.
        given_names: up to ``MAX_GIVEN_NAMES`` rows of ``name`` and ``gender`` (``female``, ``male``
            or null), used to detect names in addition to the built-in common ones.
    """
    rewritten = _rewrite_documents(
        documents.select("doc_id", "text"), key, _build_detector(given_names)
    )
    return rewritten.select("row.doc_id", "row.text", "surrogates")


def pseudonymize(
    documents: DataFrame, key: str, given_names: DataFrame | None = None
) -> DataFrame:
    """Rewrite ``text`` as ``replace_entities`` does, keeping all rows and columns.

    ``n_chars`` is recomputed if present.
    """
    return _rewrite_documents(documents, key, _build_detector(given_names)).select(
        "row.*"
    )


def _build_detector(given_names: DataFrame | None) -> EntityDetector:
    if given_names is None:
        return EntityDetector()
    name_genders = (
        given_names.filter("name <> ''").groupBy("name").agg(F.mode("gender", True))
    )
    if len(rows := name_genders.take(MAX_GIVEN_NAMES + 1)) > MAX_GIVEN_NAMES:
        raise ValueError(f"given_names must have at most {MAX_GIVEN_NAMES} names")
    return EntityDetector(dict(rows))


def _rewrite_documents(
    documents: DataFrame, key: str, detector: EntityDetector
) -> DataFrame:
    """Return each document as a ``row`` struct with pseudonymized text.

    Only documents with mentions are materialized or shuffled. The tables that map originals to
    surrogates are deleted before this function returns or raises.
    """
    if not key:
        raise ValueError("key must not be empty")
    text = coalesce_text("text")
    row_struct = F.struct("*").alias("row")
    has_mentions = detector.has_mentions(text)
    pattern = mention_pattern(F.col("parts.word"))
    unchanged = documents.filter(~has_mentions).select(
        row_struct, F.array().alias("surrogates")
    )
    row_id = F.monotonically_increasing_id().alias("number")
    with steps(documents.sparkSession, "surrogates") as save:
        name_parts = detector.name_parts(text).alias("parts")
        affected = save(
            documents.filter(has_mentions).select(row_struct, row_id, name_parts)
        )
        matches = F.regexp_extract_all("row.text", pattern, 0)
        mentions = affected.select(
            "number", F.posexplode(matches).alias("at", "mention")
        )
        mentions = save(
            mentions.withColumn("entity", normalize_mention(F.col("mention")))
        )
        entities = _resolve_kind_and_gender(
            mentions, affected.select(F.inline("parts"))
        )
        mapping = _assign_unique_surrogates(entities, key, save)
        kind = F.col("kind")
        formatted = named_struct(
            kind=kind,
            text=_match_mention_format(F.col("surrogate"), F.col("mention"), kind),
        )
        ordered = F.sort_array(
            F.collect_list(named_struct(at=F.col("at"), written=formatted))
        ).written
        replacements = (
            mentions.join(mapping, "entity")
            .groupBy("number")
            .agg(ordered.alias("surrogates"))
        )
        segments = F.split("row.text", pattern)
        interleaved = F.zip_with(
            segments,
            "surrogates.text",
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        )
        new_row = F.col("row")
        for name, column in text_columns(
            documents, F.array_join(interleaved, "")
        ).items():
            new_row = new_row.withField(name, column)
        rewritten = affected.join(replacements, "number").select(
            new_row.alias("row"), "surrogates"
        )
        return store(rewritten, "pseudonymized").unionByName(unchanged)


def _resolve_kind_and_gender(mentions: DataFrame, name_parts: DataFrame) -> DataFrame:
    """Infer the ``kind`` and ``gender`` of each ``entity`` from its usage across the corpus.

    A word that never ends a name is classified as a given name, with its most frequent gender.
    """
    name_entity = named_struct(
        kind=F.lit("family_name"), value=F.initcap("word")
    ).alias("entity")
    name_stats = name_parts.groupBy(name_entity).agg(
        F.bool_or("is_last").alias("is_last"), F.mode("gender", True).alias("gender")
    )
    kind = F.when(~F.col("is_last"), "given_name").otherwise(F.col("entity.kind"))
    entities = mentions.select("entity").distinct()
    return entities.join(name_stats, "entity", "left").select(
        "entity", kind.alias("kind"), "gender"
    )


def _assign_unique_surrogates(entities: DataFrame, key: str, save: Store) -> DataFrame:
    """Assign each ``entity`` a ``surrogate`` unique among originals and surrogates of its ``kind``.

    Common given names may match an original because they are permuted within their list. Initials
    are likewise permuted within their alphabet; those outside the known alphabets may collide.
    """
    entities = save(entities)
    kind, value = F.col("kind"), F.col("entity.value")
    is_permuted = F.col("entity.kind").isin("given_name", "initial")
    originals = entities.filter(~is_permuted).select(
        "entity", kind, value.alias("surrogate")
    )
    collision_window = Window.partitionBy(kind, "surrogate").orderBy(
        "is_draw", ~is_permuted, value
    )
    is_accepted = (F.row_number().over(collision_window) == 1) | (kind == "initial")
    pending, assigned = entities, []
    for attempt in count():
        surrogate = _generate_surrogate(kind, value, F.col("gender"), key, attempt)
        candidates = pending.withColumns(
            {"surrogate": surrogate, "is_draw": F.lit(True)}
        )
        reserved = union_all([originals, *assigned]).withColumn("is_draw", F.lit(False))
        combined = reserved.unionByName(candidates, allowMissingColumns=True)
        checked = save(combined.withColumn("won", is_accepted).filter("is_draw"))
        assigned.append(checked.filter("won").select(*originals.columns))
        pending = checked.filter("NOT won").select(*entities.columns)
        if pending.isEmpty():
            return union_all(assigned)


def _generate_surrogate(
    kind: Column, value: Column, gender: Column, key: str, attempt: int
) -> Column:
    """Generate an entity's candidate surrogate for the given attempt."""
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    extra_length = max(attempt - SAME_LENGTH_ATTEMPTS + 1, 0)
    padding = F.lit("0" * extra_length)
    permuted_name = _build_name_permutation(key)[value]

    def keyed_hash(*parts: Column) -> Column:
        return F.sha2(
            F.concat_ws(":", F.lit(key_digest), *parts, F.lit(key_digest)), 256
        )

    def generate_from_seed(seed: Column) -> Column:
        local_part = _scramble_text(
            F.concat(F.substring_index(value, "@", 1), padding), seed
        )
        # Replace a domain consistently across addresses, preserving its top-level domain.
        domain = F.regexp_extract(value, r"@.*\.", 0)
        host = let(
            keyed_hash(domain), lambda domain_seed: _scramble_text(domain, domain_seed)
        )
        suffix = _scramble_text(F.concat(F.substr(value, F.lit(2)), padding), seed)
        number = F.concat(F.left(value, F.lit(1)), suffix)
        return (
            F.when(
                kind == "email",
                F.concat(local_part, host, F.substring_index(value, ".", -1)),
            )
            .when(
                kind == "card",
                let(number, lambda digits: _with_check_digit(digits, value)),
            )
            .when(is_digit_string(kind), number)
            .when(
                kind == "ip",
                F.concat(_address(value, seed), _scramble_text(padding, seed)),
            )
            .when(
                kind == "initial",
                F.coalesce(permuted_name, _scramble_text(value, seed)),
            )
            .otherwise(
                F.coalesce(
                    permuted_name, _generate_name(value, kind, gender, seed, attempt)
                )
            )
        )

    return let(keyed_hash(kind, F.lit(attempt), value), generate_from_seed)


def _seeded_choice(seed: Column, place: Column, num_options: Column | int) -> Column:
    """Hash the seed to an index in ``range(num_options)``, independently for each position."""
    return F.pmod(F.xxhash64(seed, place), F.lit(num_options)).cast("int")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _scramble_text(text: Column, seed: Column) -> Column:
    """Replace each digit with a digit and each letter with one of its script; keep the rest."""

    def replace_character(character: Column, place: Column) -> Column:
        def choose_in_range(first: str, last: str) -> Column:
            code_point = ord(first) + _seeded_choice(
                seed, place, ord(last) - ord(first) + 1
            )
            return F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

        replacement = F.when(character.rlike(r"\p{N}"), choose_in_range("0", "9"))
        for script, bounds in LETTER_RANGES.items():
            replacement = replacement.when(
                character.rlike(rf"\p{{Is{script}}}"), choose_in_range(*bounds)
            )
        return replacement.when(
            character.rlike(r"\p{L}"), choose_in_range("a", "z")
        ).otherwise(character)

    return F.array_join(F.transform(_split_characters(text), replace_character), "")


def _with_check_digit(digits: Column, original: Column) -> Column:
    """Set the last digit so the number passes the Luhn check if and only if the original does."""

    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, place: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(_split_characters(F.reverse(number)), weight_digit)
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term)

    payload = F.left(digits, F.length(digits) - 1)
    check_digit = F.pmod(
        luhn_sum(original) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _address(original: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as the original."""

    def generate_octet(octet: Column, place: Column) -> Column:
        low = F.element_at(F.lit([0, 10, 100]), F.length(octet))
        high = F.element_at(F.lit([10, 100, 256]), F.length(octet))
        return (low + _seeded_choice(seed, place, high - low)).cast("string")

    return F.array_join(F.transform(F.split(original, r"\."), generate_octet), ".")


def _build_name_permutation(key: str) -> Column:
    """Map each common given name or initial to the next in a keyed cyclic ordering of its list."""
    sources, targets = [], []
    for names in (*map(str.split, GIVEN_NAMES.values()), *ALPHABETS):
        shuffled = sorted(
            names, key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        sources, targets = sources + shuffled, targets + shuffled[1:] + shuffled[:1]
    return F.str_to_map(
        F.lit(
            ",".join(f"{source}:{target}" for source, target in zip(sources, targets))
        )
    )


def _generate_name(
    original: Column, kind: Column, gender: Column, seed: Column, attempt: int
) -> Column:
    """Generate a pronounceable name in the original's script, with a suffix of the same gender.

    A given name of unknown gender is treated as female if it has a typically feminine ending.
    """
    is_female = F.coalesce(gender == "female", original.rlike("[aаяαη]$"))

    def build_name(syllables: Syllables) -> Column:
        def choose_letter(place: Column) -> Column:
            letters = F.when(place % 2 == 0, syllables.consonants).otherwise(
                syllables.vowels
            )
            return letters.substr(
                _seeded_choice(seed, place, F.length(letters)) + 1, F.lit(1)
            )

        num_syllables = (
            F.greatest(F.lit(2), F.floor(F.length(original) / 3)) + attempt // 2
        )
        stem = F.transform(F.sequence(F.lit(0), 2 * num_syllables - 1), choose_letter)
        given_suffix = F.when(is_female, syllables.female_given).otherwise(
            syllables.male_given
        )
        suffix = F.when(kind == "given_name", given_suffix)
        suffix = suffix.when(
            original.rlike(syllables.feminine_pattern), syllables.feminine
        )
        return F.initcap(F.concat_ws("", stem, suffix.otherwise(syllables.masculine)))

    non_latin_names = (
        F.when(original.rlike(rf"^\p{{Is{script}}}"), build_name(syllables))
        for script, syllables in NAME_SYLLABLES.items()
        if script != "Latin"
    )
    return F.coalesce(*non_latin_names, build_name(NAME_SYLLABLES["Latin"]))


def _match_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Apply the mention's capitalization, or its country code and punctuation, to the surrogate."""

    def count_digits(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\d"))

    def match_case(new: Column, old: Column) -> Column:
        return F.when(old.rlike(r"^\P{Ll}*+$(?<=\p{Lu})"), F.upper(new)).otherwise(new)

    def replace_digit(character: Column, place: Column) -> Column:
        position = original_length - count_digits(F.substr(mention, place + 2))
        should_replace = character.rlike(r"\d") & (position > 0)
        return F.when(should_replace, surrogate.substr(position, F.lit(1))).otherwise(
            character
        )

    original_length = F.length("entity.value")
    extra_digits = F.substr(surrogate, original_length + 1)
    number = F.concat_ws(
        "", F.transform(_split_characters(mention), replace_digit), extra_digits
    )
    email = F.array_join(
        F.zip_with(
            _split_characters(surrogate), _split_characters(mention), match_case
        ),
        "",
    )
    return (
        F.when(kind == "email", email)
        .when(is_digit_string(kind), number)
        .when(kind.isin(*NAME_KINDS), match_case(surrogate, mention))
        .otherwise(surrogate)
    )
