"""Read and write CSV files with a header, in a dialect that round-trips arbitrary text.

Quoted values may contain newlines, so record boundaries can only be found by reading each file from
the start in a single task. Setting ``one_line_records`` makes files splittable across tasks at any
line boundary; whitespace-only lines are then skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED_RECORD = "malformed_record"

# RFC 4180 quoting: quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable across tasks, so keep them small.
RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``df`` to a new folder of CSV files. Set ``records_per_file`` to 0 for no limit."""
    df.write.options(
        **CSV_OPTIONS,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=records_per_file,
    ).csv(folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    infer_types: bool = False,
    one_line_records: bool = False,
) -> DataFrame:
    """Read CSV files with a header as strings, or infer the schema at the cost of an extra scan."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=not one_line_records, inferSchema=infer_types
    )
    return reader.csv(folder)


def read_csv_records(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    one_line_records: bool = False,
) -> DataFrame:
    """Read the declared ``columns`` as strings, failing if a file's header does not match.

    ``malformed_record`` holds the raw text of a record with too few or too many fields.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, MALFORMED_RECORD]]
    )
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=not one_line_records
    )
    return reader.csv(
        folder, enforceSchema=False, columnNameOfCorruptRecord=MALFORMED_RECORD
    )
