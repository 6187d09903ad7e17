"""Parse the provider's NDJSON, where each line has the form ``{"event": name, "properties": {...}}``."""

from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from eventmill.functions.json_values import (
    as_integer,
    as_map,
    as_string,
    as_text,
    integer_sql,
    is_object,
    property_of,
    quote_numbers,
    text_sql,
)

# Composite key that identifies an event. The insert id alone is not unique because devices occasionally reuse it.
IDENTITY = ("event", "epoch_s", "distinct_id", "insert_id")
IDENTITY_PROPERTIES = ("time", "distinct_id", "$insert_id")

ALL_PROPERTIES = MapType(StringType(), VariantType())

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def pruned_properties_schema(*keys: str) -> StructType:
    """Build a ``properties`` schema with only the given keys. Skipping the rest nearly halves the parsing cost."""
    return StructType([StructField(key, VariantType()) for key in dict.fromkeys(keys)])


def parse_lines(
    lines: DataFrame,
    properties_type: DataType = ALL_PROPERTIES,
    keep_blank: bool = False,
) -> DataFrame:
    """Parse ``line_text``, adding ``valid``, ``event`` and typed ``properties``. Skips blank lines by default.

    A line is valid if it is a single JSON object with a string ``event`` and an object ``properties``; otherwise
    both columns are null. Duplicate keys resolve to the last value, which requires this function to enable
    ``spark.sql.variant.allowDuplicateKeys`` on the session. Spark's JSON file reader is unsuitable because it
    ignores trailing content, expands arrays into multiple rows and discards the raw text of well-formed lines
    that are not events.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first JSON value. To detect trailing content, wrap the line in an array
    # with a checksum trailer, which is parsed as the second element only if the line is exactly one complete value.
    text = F.col("line_text")
    checksum = F.octet_length(text)
    wrapped = F.concat(
        F.lit("["),
        quote_numbers(text),
        F.lit(',{"event":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    if isinstance(properties_type, StructType):
        # Struct parsing keeps an earlier ``properties`` if the last is not an object, so deduplicate keys via VARIANT.
        has_repeated_key = (
            F.octet_length(F.substring_index(text, '"properties"', 2)) < checksum
        )
        may_have_duplicates = (
            has_repeated_key | text.contains("\\u006") | text.contains("\\u007")
        )
        wrapped = F.when(
            may_have_duplicates, F.to_json(F.try_parse_json(wrapped))
        ).otherwise(wrapped)
    parse_type = (
        properties_type if isinstance(properties_type, StructType) else VariantType()
    )
    schema = ArrayType(
        StructType().add("event", VariantType()).add("properties", parse_type)
    )
    record = F.get("_json", 0)
    trailer = F.get("_json", 1)
    properties = record["properties"]
    has_properties = (
        properties.isNotNull()
        if isinstance(properties_type, StructType)
        else is_object(properties)
    )
    event = F.when(
        (trailer["event"].try_cast("int") == checksum) & has_properties,
        as_string(record["event"]),
    )
    is_valid = F.col("event").isNotNull()
    typed_properties = (
        as_map(properties) if isinstance(properties_type, MapType) else properties
    )
    return (
        lines.filter(F.lit(keep_blank) | (F.ltrim(text, F.lit(" \t")) != ""))
        .withColumn(
            "_json",
            with_pushdown_barrier(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("event", with_pushdown_barrier(event))
        .select(
            *lines.columns,
            is_valid.alias("valid"),
            "event",
            F.when(is_valid, typed_properties).alias("properties"),
        )
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in an ``explode`` so Spark does not inline the expression into every pushed-down filter."""
    return F.explode(F.array(column))


def valid_lines(
    lines: DataFrame, properties_type: DataType = ALL_PROPERTIES
) -> DataFrame:
    """Apply ``parse_lines`` and drop invalid lines."""
    return parse_lines(lines, properties_type).filter("valid").drop("valid")


def parse_event_lines(
    lines: DataFrame,
    event_names: str | Collection[str],
    properties_type: DataType = ALL_PROPERTIES,
) -> DataFrame:
    """Return the ``valid_lines`` for the given events. Only lines containing a given name or an escape are parsed."""
    names = [event_names] if isinstance(event_names, str) else list(event_names)
    candidates = lines.filter(
        reduce(
            or_,
            (F.col("line_text").contains(substring) for substring in [*names, "\\"]),
        )
    )
    return valid_lines(candidates, properties_type).filter(F.col("event").isin(names))


def identity_columns(
    get_property: Callable[[str], Column] = property_of,
) -> list[Column]:
    """Return the ``IDENTITY`` columns for lines parsed with at least ``IDENTITY_PROPERTIES``."""
    return [
        F.col("event"),
        as_integer(get_property("time")).alias("epoch_s"),
        as_text(get_property("distinct_id")).alias("distinct_id"),
        as_text(get_property("$insert_id")).alias("insert_id"),
    ]


PARSED_LINES_SQL = r"""
SELECT line_id, run_id, export_day, line_text, is_latest,
       coalesce(json_type(record, '/event') = 'VARCHAR' AND json_type(record, '/properties') = 'OBJECT', false)
           AS valid,
       CASE WHEN valid THEN json_extract_string(record, '/event') END AS event,
       CASE WHEN valid THEN json_extract(record, '/properties') END AS properties
FROM (SELECT *, run_id = max(run_id) OVER (PARTITION BY export_day) AS is_latest,
             CASE WHEN json_valid(line_text) THEN line_text END AS record
      FROM export_lines)
WHERE regexp_matches(line_text, '[^ \t]')
"""

VALID_LINES_SQL = f"SELECT * FROM ({PARSED_LINES_SQL}) WHERE valid"

LATEST_VALID_LINES_SQL = f"{VALID_LINES_SQL} AND is_latest"

IDENTITY_COLUMNS_SQL = f"""
event, {integer_sql("time")} AS epoch_s, {text_sql("distinct_id")} AS distinct_id,
{text_sql("$insert_id")} AS insert_id
"""
