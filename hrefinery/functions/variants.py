"""Parse JSON with an unknown schema as ``VARIANT``, so a type mismatch in one field does not affect the others."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_JSON_START_PATTERN = r'\A[ \t\r\n]*+[{\["0-9tfn-]'
VALUE_PATH = "$[0]"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_with_checksum(text: Column) -> Column:
    """Parse ``[<text>, <hash of text>]``, placing the original JSON value at :data:`VALUE_PATH`.

    Spark's parser stops after the first value and ignores trailing content. The checksum is parsed as the
    second element only if the text is exactly one JSON value, which :func:`is_valid_json` checks.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.when(text.rlike(_JSON_START_PATTERN), F.try_parse_json(wrapped_json))


def is_valid_json(parsed: Column, text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON value, given its :func:`parse_json_with_checksum` result."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def parse_json_as(text: Column, data_type: str) -> Column:
    """Parse a single JSON value as ``data_type``, returning null if it is invalid or cannot be cast."""
    parsed = parse_json_with_checksum(text)
    return F.when(
        is_valid_json(parsed, text), F.try_variant_get(parsed, VALUE_PATH, data_type)
    )


def string_value(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null. A plain cast would also accept numbers and objects."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_absent_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)
