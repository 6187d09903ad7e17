"""Join the five event types by user and conversation.

Joins are null-safe and duplicate events fan out, so a merge produces one row per combination of events.
Identical rows are collapsed into a ``copies`` count (see ``operators.copies``). ``scope`` lists additional join
keys: ``("day",)`` joins within each day, while an empty scope joins across the whole input.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.events import (
    COMPLETION,
    EXPERIMENT,
    FIRST_START,
    START,
    SUBSCRIPTION,
    has,
    is_event_type,
    when_event_type,
)
from eventmill.operators.copies import count_duplicates, expand_duplicates
from eventmill.operators.multiway import (
    join_cardinality,
    multiway_join,
    filter_skewed_keys,
    count_rows_per_side,
)
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events

# Maps source columns to feature column names for each event type.
_MERGED_COLUMNS = {
    FIRST_START: {"local_time": "datelocaltimecomfirsta"},
    START: {
        "conversation_id": "conversationid",
        "app_version": "app_versionconsta",
        "conversation_index": "conversationindexconsta",
        "conversation_started_at": "conversationstartedatconsta",
    },
    COMPLETION: {
        "conversation_id": "conversationid",
        "paths_completed": "pathscompletedconcom",
    },
    EXPERIMENT: {"conversation_id": "conversationid", "ab_value": "valueabonbvoi"},
    SUBSCRIPTION: {"conversation_id": "conversationid", "frequency": "frequencysubcon"},
}

# Output columns of the full merge, in order.
RAW_COLUMNS = (
    "distinct_id",
    "conversationid",
    "app_versionconsta",
    "conversationindexconsta",
    "conversationstartedatconsta",
    "valueabonbvoi",
    "pathscompletedconcom",
    "datelocaltimecomfirsta",
    "frequencysubcon",
)

# Event types that are joined to a conversation's start event.
OUTCOME_TYPES = (COMPLETION, EXPERIMENT, SUBSCRIPTION)

# The struct column that holds each event type's values during a merge.
EVENT_STRUCT_COLUMNS = {
    FIRST_START: "first_start",
    START: "start",
    COMPLETION: "completion",
    EXPERIMENT: "experiment",
    SUBSCRIPTION: "subscription",
}


def count_events(
    events: DataFrame, scope: Sequence[str] = (), types: Sequence[str] = OUTCOME_TYPES
) -> DataFrame:
    """Count identical first starts, starts and events of ``types`` in one aggregation and materialize the result.

    Each row has its keys and a struct of feature values and ``copies``, named per ``EVENT_STRUCT_COLUMNS``.
    """
    event_names = (FIRST_START, START, *types)

    def build_struct(name: str) -> Column:
        aliases = {
            source: target
            for source, target in _MERGED_COLUMNS[name].items()
            if target != "conversationid"
        }
        return when_event_type(
            name,
            F.struct(*(F.col(source).alias(aliases[source]) for source in aliases)),
        ).alias(EVENT_STRUCT_COLUMNS[name])

    conversation_id = F.when(
        ~is_event_type(FIRST_START), F.col("conversation_id")
    ).alias("conversationid")
    projected = events.filter(is_event_type(*event_names)).select(
        *scope, "distinct_id", conversation_id, *map(build_struct, event_names)
    )
    with_copies = {
        EVENT_STRUCT_COLUMNS[name]: F.col(EVENT_STRUCT_COLUMNS[name]).withField(
            "copies", F.col("copies")
        )
        for name in event_names
    }
    return materialize(
        count_duplicates(projected).withColumns(with_copies).drop("copies")
    )


def merge_event_structs(
    event_structs: DataFrame,
    scope: Sequence[str] = (),
    keep_unstarted: bool = False,
    wanted: Column | None = None,
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Join first starts to starts by user, and starts to all other event structs by conversation.

    ``event_structs`` has the keys and one struct column per join side, and should be materialized. The result adds
    ``num_convo``, the user's count of distinct started conversations. Rows that fail the ``wanted`` predicate are
    included in that count but not joined. With ``keep_unstarted``, a user without starts gets an all-null start.
    ``gaps`` adds the join side ``gap``; the finite date range limits it to a few distinct rows per conversation.
    """
    user_keys = [*scope, "distinct_id"]
    conversation_keys = [*scope, "distinct_id", "conversationid"]
    sides = [
        name
        for name in event_structs.columns
        if name not in (*conversation_keys, "first_start")
    ]
    has_start = F.col("start") > 0
    row_counts = count_rows_per_side(
        event_structs, conversation_keys, ["first_start", *sides]
    )
    user_stats = row_counts.groupBy(*user_keys).agg(
        F.sum("first_start").alias("first_start"),
        F.sum(F.when(has_start | F.lit(keep_unstarted), join_cardinality(sides))).alias(
            "conversation"
        ),
        F.lit(1).alias("target"),
        F.when(has("distinct_id"), F.count_if(has_start & has("conversationid"))).alias(
            "num_convo"
        ),
        F.bool_or(has_start).alias("started"),
    )
    # Materialize user stats and the few skewed conversations together to scan and shuffle ``event_structs`` once.
    stats = materialize(
        _union_by_name(user_stats, filter_skewed_keys(row_counts, sides))
    )
    # Keep users without a first start: the final join drops their rows, but they need skew tiling until then.
    user_stats = stats.filter(has("target"))
    row_counts = stats.filter(F.col("target").isNull())

    filtered = event_structs if wanted is None else event_structs.filter(wanted)
    join_input = filtered.filter(~has("first_start")).drop("first_start")
    if keep_unstarted:
        start_schema = event_structs.schema["start"].dataType
        null_start = F.struct(
            *(
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in start_schema
            )
        )
        join_input = _union_by_name(
            join_input,
            user_stats.filter(~F.col("started")).select(
                *user_keys, null_start.alias("start")
            ),
        )
    if gaps is not None:
        join_input = _union_by_name(join_input, gaps)
        sides = [*sides, "gap"]
        row_counts = row_counts.withColumn("gap", F.lit(1))
    conversations = multiway_join(
        join_input, conversation_keys, sides, ["start"], row_counts
    )
    join_input = _union_by_name(
        conversations.select(
            *user_keys, F.struct("conversationid", *sides).alias("conversation")
        ),
        filtered.filter(has("first_start")).select(*user_keys, "first_start"),
        user_stats.select(*user_keys, F.struct("num_convo").alias("target")),
    )
    user_sides = ["conversation", "first_start", "target"]
    return multiway_join(
        join_input, user_keys, user_sides, user_sides, user_stats
    ).select(*user_keys, "first_start", "conversation.*", "target.*")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def flatten_merged(merged: DataFrame) -> DataFrame:
    """Flatten the merged structs into top-level columns and set ``copies`` to the product of their counts."""
    struct_fields = {
        field.name: field.dataType.names
        for field in merged.schema
        if isinstance(field.dataType, StructType)
    }
    value_columns = [
        f"{side}.{name}"
        for side, names in struct_fields.items()
        for name in names
        if name != "copies"
    ]
    copies_expr = " * ".join(f"nvl({side}.copies, 1)" for side in struct_fields)
    return merged.selectExpr(
        *(name for name in merged.columns if name not in struct_fields),
        *value_columns,
        f"{copies_expr} AS copies",
    )


def merge_events(events: DataFrame, types: Sequence[str] = OUTCOME_TYPES) -> DataFrame:
    """Join each first start to its user's starts and their events of ``types``, unfiltered and with ``copies``.

    A first start whose user never started a conversation is kept, with null start columns.
    """
    return flatten_merged(
        merge_event_structs(count_events(events, types=types), keep_unstarted=True)
    ).drop("num_convo")


def format_merged(merged: DataFrame) -> DataFrame:
    """Expand ``copies`` into duplicate rows, order the raw columns and format the paths as a ``|``-delimited string."""
    expanded = expand_duplicates(merged)
    if "pathscompletedconcom" in expanded.columns:
        expanded = expanded.withColumn(
            "pathscompletedconcom", F.array_join("pathscompletedconcom", "|")
        )
    raw_columns = [column for column in RAW_COLUMNS if column in expanded.columns]
    return expanded.select(
        *raw_columns,
        *(column for column in expanded.columns if column not in raw_columns),
    )


def join_conversation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine raw feature columns over the full event history, before any filtering or encoding."""
    return format_merged(merge_events(read_app_events(spark, data_dir)))


def merged_events_sql(
    events: str, scope: Sequence[str] = (), types: Sequence[str] = OUTCOME_TYPES
) -> str:
    """Return the DuckDB SQL equivalent of ``merge_events`` over the relation ``events``, with duplicates expanded."""

    def select_events(name: str) -> str:
        renamed = [
            f"{source} AS {target}" for source, target in _MERGED_COLUMNS[name].items()
        ]
        return f"(SELECT {', '.join([*scope, 'distinct_id', *renamed])} FROM {events} WHERE event_name = '{name}')"

    def left_join(left: str, right: str, keys: list[str]) -> str:
        condition = " AND ".join(
            f"l.{key} IS NOT DISTINCT FROM r.{key}" for key in keys
        )
        return f"(SELECT l.*, r.* EXCLUDE ({', '.join(keys)}) FROM {left} l LEFT JOIN {right} r ON {condition})"

    merged = left_join(
        select_events(FIRST_START), select_events(START), [*scope, "distinct_id"]
    )
    for name in types:
        merged = left_join(
            merged, select_events(name), [*scope, "distinct_id", "conversationid"]
        )
    return f"SELECT * FROM {merged}"


def formatted_merge_sql(types: Sequence[str] = OUTCOME_TYPES) -> str:
    """Return the DuckDB SQL equivalent of ``format_merged`` over the event history merged with ``types``."""
    merged_columns = {
        column
        for name in (FIRST_START, START, *types)
        for column in _MERGED_COLUMNS[name].values()
    }
    paths_expr = "array_to_string([p FOR p IN pathscompletedconcom IF p IS NOT NULL], '|') AS pathscompletedconcom"
    columns = [
        paths_expr if name == "pathscompletedconcom" else name
        for name in RAW_COLUMNS
        if name in merged_columns
    ]
    return f"SELECT distinct_id, {', '.join(columns)} FROM ({merged_events_sql('app_events', types=types)})"


JOIN_CONVERSATION_EVENTS_SQL = formatted_merge_sql()
