"""Pipeline that turns a raw corpus into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All but the last preserve the input columns.
Nulls, empty and very long texts, duplicate rows, empty tables and extra columns are handled as
documented on each stage and in the shared operator conventions of ``tallyhouse.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import place_pieces, token_pieces
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.reports import corpus_quality_model
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.storage import steps
from tallyhouse.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled ``docs`` and drop documents scoring below 0.5.

    Null texts are scored as empty, and duplicates get equal scores. Without labels, keep all rows.
    """
    return drop_low_quality(
        docs, corpus_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (80% overlap in five-word shingles).

    Duplicate rows collapse to one. Null, empty and blank texts never match and are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null texts stay null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its pieces, with their token ids, into 2,048-token sequences.

    A null or empty text yields one end-of-document token. Duplicate rows are packed separately.
    """
    return place_pieces(token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    The last stage persists its own pieces, so the intermediate tables are deleted before the
    result is read.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with steps(spark, "corpus_pipeline") as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)
