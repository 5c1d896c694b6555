"""Helpers for reading corpus tables and deduplicating their texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.raw import get_raw_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(get_raw_path(data_dir, name))


def coalesce_text(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_key(text: Column | str) -> Column:
    """Hash text to a 128-bit join and grouping key. Null is treated as an empty string."""
    return F.substring(F.unhex(F.sha2(coalesce_text(text), 256)), 1, 16)


def text_columns(documents: DataFrame, text: Column) -> dict[str, Column]:
    """Return the column updates for a new text: ``text``, and ``n_chars`` if it is in the schema."""
    if "n_chars" not in documents.columns:
        return {"text": text}
    return {
        "text": text,
        "n_chars": F.length(text).cast(documents.schema["n_chars"].dataType),
    }


def distinct_texts(documents: DataFrame, **summaries: Column) -> DataFrame:
    """Deduplicate by text ``key``, returning ``first_id`` (minimum id), ``copies`` and ``summaries``.

    Duplicates are partially aggregated before the shuffle, and the text itself is not shuffled.
    """
    summary_cols = (summary.alias(name) for name, summary in summaries.items())
    keyed = documents.select(text_key("text").alias("key"), "doc_id", *summary_cols)
    return keyed.groupBy("key").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in summaries),
    )


def with_first_text(deduplicated: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto ``distinct_texts`` rows, once per document with a matching text and id."""
    texts = documents.select(text_key("text").alias("text_key"), "doc_id", "text")
    keys_match = F.col("key") == F.col("text_key")
    joined = texts.join(
        deduplicated, keys_match & F.col("first_id").eqNullSafe(F.col("doc_id"))
    )
    return joined.drop("text_key", "doc_id")
