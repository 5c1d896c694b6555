"""String parsing and formatting, independent of locale and time zone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_ADDRESS = rf"\A{OCTET}(?:\.{OCTET}){{3}}\z"

# ISO 8601 UTC timestamp with milliseconds, e.g. 2023-03-31T08:05:09.120Z. Year 0 is invalid.
UTC_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def unicode_upper(text: Column) -> Column:
    """Convert to upper case using Unicode rules rather than the system locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def ipv4_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to an integer; null if invalid or padded with whitespace."""
    octets = F.split(address, r"\.").cast("array<bigint>")
    number = F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return F.when(address.rlike(IPV4_ADDRESS), number)


def parse_utc_time(text: Column) -> Column:
    """The instant written like ``2023-03-31T08:05:09.120Z``; null for other or impossible times."""
    return F.when(text.rlike(UTC_TIME), text.try_cast("timestamp"))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text with ``schema``, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array and accepted only if a sentinel element directly follows it.
    The sentinel holds the text's own SHA-256 digest, so the input cannot forge it.
    """
    element_type = StructType.fromDDL(schema).add("_closing", "string")
    digest = F.sha2(text, 256)

    def parse_with_sentinel(sentinel: Column) -> Column:
        def extract_if_valid(parsed: Column) -> Column:
            is_valid = (F.array_size(parsed) == 2) & (
                F.get(parsed, 1)["_closing"] == sentinel
            )
            return F.when(is_valid, F.get(parsed, 0).dropFields("_closing"))

        wrapped = F.concat(
            F.lit("["), text, F.lit(',{"_closing":"'), sentinel, F.lit('"}]')
        )
        values = F.from_json(wrapped, ArrayType(element_type), STRICT_JSON)
        return F.transform(F.array(values), extract_if_valid)[0]

    return F.transform(F.array(digest), parse_with_sentinel)[0]


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize fields as a JSON object, including nulls so that all rows have the same keys."""
    record = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.to_json(record, {"ignoreNullFields": "false"})


def to_string_map(fields: Mapping[str, Column]) -> Column:
    """Build a map from field names to values cast to string, preserving nulls."""
    names = F.array(*[F.lit(name) for name in fields])
    return F.map_from_arrays(
        names, F.array(*[value.cast("string") for value in fields.values()])
    )
