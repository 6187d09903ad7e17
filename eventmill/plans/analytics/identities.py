"""Identity resolution: group user ids that share a device, as they probably belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import CONVERSATION_KEY, START, USER_KEY, has, is_event_type
from eventmill.operators.components import connected_components
from eventmill.operators.joins import find_hot_keys, salted_join
from eventmill.sources.tables import read_app_events


def shared_device_links(events: DataFrame) -> DataFrame:
    """Return edges from each user of a device (``a``) to its minimum user id (``b``), avoiding an all-pairs join."""
    device_users = (
        events.filter(has("distinct_id") & (F.col("device_id") != ""))
        .select("device_id", "distinct_id")
        .distinct()
    )
    shared_devices = (
        device_users.groupBy("device_id")
        .agg(F.min("distinct_id").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = salted_join(
        device_users.withColumnRenamed("distinct_id", "a"),
        shared_devices,
        ["device_id"],
    )
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def identity_groups(events: DataFrame) -> DataFrame:
    """Return each non-null user id with its group's minimum user id, size and distinct conversation count."""
    linked_users = connected_components(shared_device_links(events)).withColumnRenamed(
        "node", "distinct_id"
    )
    component = F.coalesce("component", "distinct_id").alias("component")
    users = events.filter(has("distinct_id")).select("distinct_id").distinct()
    members = users.join(linked_users, "distinct_id", "left").select(
        "distinct_id", component
    )
    starts = events.filter(is_event_type(START) & has(*CONVERSATION_KEY)).select(
        *CONVERSATION_KEY
    )
    conversation_counts = (
        salted_join(starts, linked_users, USER_KEY, "left")
        .groupBy(component)
        .agg(F.count_distinct("conversation_id").alias("group_num_convo"))
    )
    groups = (
        members.groupBy("component")
        .agg(F.min("distinct_id").alias("group_id"), F.count("*").alias("group_users"))
        .join(conversation_counts, "component", "left")
        .fillna({"group_num_convo": 0})
    )
    return salted_join(
        members, groups, ["component"], hot=find_hot_keys(linked_users, ["component"])
    ).drop("component")


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids connected by shared devices and count conversations per group."""
    return identity_groups(read_app_events(spark, data_dir))


IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT distinct_id, device_id FROM app_events WHERE distinct_id IS NOT NULL AND device_id <> ''
), reachable(distinct_id, other) AS (
    SELECT distinct_id, distinct_id FROM app_events WHERE distinct_id IS NOT NULL
    UNION
    SELECT r.distinct_id, b.distinct_id
    FROM reachable r JOIN uses a ON a.distinct_id = r.other JOIN uses b ON b.device_id = a.device_id
), members AS (SELECT distinct_id, min(other) AS group_id FROM reachable GROUP BY distinct_id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT distinct_id) AS group_users,
           count(DISTINCT conversation_id) FILTER (event_name = '{START}') AS group_num_convo
    FROM members JOIN app_events USING (distinct_id) GROUP BY group_id
) USING (group_id)
"""
