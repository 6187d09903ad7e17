"""Read subscription CSV files with headers, the fallback source when an extract is missing subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.sources.tables import replace_table

# Names and declared types of the 40 CSV columns, in file order.
SUBSCRIPTION_SCHEMA = """
    app_build_numbersubcon string, app_releasesubcon string, app_versionsubcon string,
    app_version_stringsubcon string, carriersubcon string, citysubcon string, device_idsubcon string,
    had_persisted_distinct_idsubcon double, insert_idsubcon string, ios_ifasubcon string,
    lib_versionsubcon string, manufacturersubcon string, modelsubcon string, ossubcon string,
    os_versionsubcon string, radiosubcon string, regionsubcon string, screen_heightsubcon double,
    screen_widthsubcon double, wifisubcon double, conversationid string, conversationindexsubcon double,
    currencysubcon string, datedayofthemonthsubcon double, datedayoftheweeksubcon double,
    datehourofthedaysubcon string, datelocaltimesubcon string, eventidsubcon string, frequencysubcon string,
    idsubcon string, platformsubcon string, pricesubcon string, subscriptionoriginsubcon string,
    distinct_id string, mp_country_codesubcon string, mp_device_modelsubcon string, mp_libsubcon string,
    mp_processing_time_mssubcon double, timesubcon double, eventsubcon string
"""

_NUMBER = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_SCHEMA_MISMATCH_COLUMN = "_misfit"


def parse_subscription_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the subscription columns, plus a ``rejected_for`` reason that is null if valid.

    Empty lines and header rows are skipped wherever they appear. Fields are parsed as strings and validated before
    casting, because Spark's numeric parser would accept ``3d`` and ``NaN``.
    """
    schema = StructType.fromDDL(SUBSCRIPTION_SCHEMA)
    string_schema = ", ".join(
        f"{name} string" for name in [*schema.names, _SCHEMA_MISMATCH_COLUMN]
    )
    record = F.from_csv(
        "line_text",
        string_schema,
        {"escape": '"', "columnNameOfCorruptRecord": _SCHEMA_MISMATCH_COLUMN},
    )
    first_column = schema.names[0]
    numeric_values = F.array(
        *(field.name for field in schema if field.dataType.typeName() == "double")
    )
    rejection_reason = F.when(
        F.col(_SCHEMA_MISMATCH_COLUMN).isNotNull(), "field_count"
    ).when(
        F.exists(numeric_values, lambda value: ~value.rlike(_NUMBER)), "not_a_number"
    )
    return (
        lines.filter(F.col("line_text") != "")
        .select("*", F.inline(F.array(record)))
        .filter(~F.col(first_column).eqNullSafe(first_column))
        .select(
            *lines.columns,
            rejection_reason.alias("rejected_for"),
            *(F.col(field.name).try_cast(field.dataType) for field in schema),
        )
    )


def read_subscription_files(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Read typed records from all files under ``folder``, overwriting ``quarantine_path`` with rejected lines."""
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line_text")
    )
    parsed = parse_subscription_lines(lines)
    is_rejected = F.col("rejected_for").isNotNull()
    replace_table(
        parsed.filter(is_rejected).select("file", "line_text", "rejected_for"),
        quarantine_path,
    )
    return parsed.filter(~is_rejected).drop("file", "line_text", "rejected_for")
