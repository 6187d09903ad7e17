"""Feature encoders for the experiment arm and the paths (exercises) completed in a conversation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WITH_VOICE = "With Voice"
NO_VOICE = "No Voice"

# Encoded value of each experiment arm in the feature table.
ARM_CODES = {WITH_VOICE: "1", NO_VOICE: "2"}

PATH_PREFIX = "path_"
NO_PATH = "path_n"

# Indicator columns included in every feature export, in output order.
STANDARD_PATHS = (
    "path_acceptance",
    "path_goals",
    "path_journaling",
    "path_mindfulness",
    "path_mood_after",
    "path_mood_tracking",
    "path_n",
    "path_self_compassion",
    "path_thinking_traps",
    "path_thought_category",
    "path_thoughts",
)


def encode_arm(arm: Column) -> Column:
    """Map an experiment arm to its code. Unknown arms and nulls pass through so they remain visible downstream."""
    encoded = arm
    for label, code in ARM_CODES.items():
        encoded = F.when(arm == label, code).otherwise(encoded)
    return encoded


def path_name(label: Column) -> Column:
    """A label's indicator name: ``Mood Tracking`` gives ``path_mood_tracking``."""
    return F.concat(
        F.lit(PATH_PREFIX), F.replace(F.lower(label), F.lit(" "), F.lit("_"))
    )


def path_set(labels: Column | str) -> Column:
    """Convert labels to sorted, distinct path names. Null labels are ignored; a null array returns null."""
    return F.sort_array(
        F.array_distinct(F.transform(F.array_compact(labels), path_name))
    )


def or_no_path(paths: Column | str) -> Column:
    """Replace a null array with ``["path_n"]``. Empty arrays are left unchanged."""
    return F.coalesce(paths, F.array(F.lit(NO_PATH)))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.coalesce(condition.cast("int"), F.lit(0))


def path_indicators(
    paths: str, vocabulary: Iterable[str] = STANDARD_PATHS
) -> list[Column]:
    """Multi-hot encode ``paths`` as one 0/1 column per vocabulary entry."""
    # One SQL expression per column keeps plan construction fast for wide tables. Hex literals need no escaping.
    sql_template = f"nvl(int(array_contains({paths}, string(X'%s'))), 0)"
    return [
        F.expr(sql_template % path.encode().hex()).alias(path) for path in vocabulary
    ]


def path_mask(labels: Column | str) -> Column:
    """Encode the standard paths in ``labels`` as a bitmask for ``bit_or`` aggregation. A null array returns null."""
    bit_by_path = F.create_map(
        *(
            F.lit(item)
            for bit, path in enumerate(STANDARD_PATHS)
            for item in (path, 1 << bit)
        )
    )
    return F.aggregate(
        labels,
        F.lit(0),
        lambda mask, label: mask.bitwiseOR(
            F.coalesce(F.try_element_at(bit_by_path, path_name(label)), F.lit(0))
        ),
    )


def mask_indicators(mask: Column | str) -> list[Column]:
    """Expand a ``path_mask`` bitmask into the standard 0/1 indicator columns."""
    return [
        F.getbit(mask, F.lit(bit)).cast("int").alias(path)
        for bit, path in enumerate(STANDARD_PATHS)
    ]


def encode_arm_sql(arm: str) -> str:
    """Return the DuckDB equivalent of ``encode_arm``."""
    return f"CASE {arm} WHEN '{WITH_VOICE}' THEN '1' WHEN '{NO_VOICE}' THEN '2' ELSE {arm} END"


def path_set_sql(labels: str) -> str:
    """Return the DuckDB equivalent of ``path_set``."""
    return f"list_sort(list_distinct(['path_' || replace(lower(label), ' ', '_') FOR label IN {labels}]))"


def path_indicators_sql(paths: str) -> str:
    """Return the standard ``path_indicators`` as a DuckDB select list."""
    return ", ".join(
        f"list_contains({paths}, '{path}')::INT AS {path}" for path in STANDARD_PATHS
    )
