"""Reports that run one operator on a corpus directory and summarize its output as flat rows.

Long values are replaced with digests so that runs or corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import Forest
from tallyhouse.llm.bpe import decode_ids, encode_texts
from tallyhouse.llm.decontamination import benchmark_matches, count_covered_words
from tallyhouse.llm.entities import KINDS
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.minhash import Similarity
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.packing import place_pieces, token_pieces
from tallyhouse.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from tallyhouse.llm.repeats import SHORT_REPEAT_BYTES, remove_repeats
from tallyhouse.llm.search import rank_documents
from tallyhouse.llm.secret_scan import PLAIN_PATTERNS, find_secrets
from tallyhouse.llm.surrogates import replace_entities
from tallyhouse.llm.tables import read_table

SURROGATE_KEY_SETTING = "spark.tallyhouse.surrogate.secret"
TRIAL_SURROGATE_KEY = "a public key for trial runs"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    overlaps = benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return overlaps.select(
        "doc_id",
        "n_words",
        count_covered_words(F.col("matches")).alias("n_hit"),
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text with PII replaced by surrogates, plus entity counts by kind.

    Set ``SURROGATE_KEY_SETTING`` for any output shared externally. The default trial key is public,
    so anyone could use it to verify guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    return replace_entities(read_table(spark, data_dir, "documents"), key).select(
        "doc_id",
        "text",
        _array_size("surrogates").alias("n_entities"),
        *(
            _array_size(_filter_by_kind("surrogates", kind)).alias(f"n_{kind}")
            for kind in KINDS
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = corpus_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_holdout().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def corpus_quality_model(documents: DataFrame, labels: DataFrame) -> Forest:
    """Train the corpus quality model, holding out a fixed third of the labels for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_holdout()))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with its notices and their wording differences as JSON."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        _array_size("notices").alias("n_notices"),
        _array_size(
            F.filter("notices.differences", lambda diffs: F.size(diffs) > 0)
        ).alias("n_reworded"),
        _array_size(
            F.filter("notices.reduction", lambda reduction: reduction.isNull())
        ).alias("n_by_backstop"),
        F.to_json("notices").alias("notices"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's full plain-pattern matches and list the spans of all secrets."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            _array_size(_filter_by_kind("secrets", kind)).alias(f"n_{kind}")
            for kind in PLAIN_PATTERNS
        ),
        F.sha2(format_spans(_filter_by_kind("secrets", *PLAIN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's token ID checksum and its position in a packed sequence."""
    chunks = token_pieces(read_table(spark, data_dir, "documents"))
    return place_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the group's representative.

    Similarity is based on four-word shingles.
    """
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, Similarity(shingle_words=4, percent=80))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of duplicated bytes and a digest of the remaining content.

    ``n_flagged`` also counts bytes in repeats below the removal threshold, down to about
    fifty words.
    """
    documents = read_table(spark, data_dir, "documents")
    n_flagged = F.aggregate(
        "flagged", F.lit(0), lambda total, span: total + (span.end - span.start)
    )
    return remove_repeats(
        documents, keep_first=False, flag_bytes=SHORT_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_flagged.cast("long").alias("n_flagged"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 50 matching documents for each benchmark item, with rank and score."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(documents, items, k=50)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    return decode_ids(encode_texts(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _filter_by_kind(findings_col: str, *kinds: str) -> Column:
    return F.filter(findings_col, lambda finding: finding.kind.isin(*kinds))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")
