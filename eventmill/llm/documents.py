"""Shared helpers for corpus operators: document keys, the holdout split, and memory-bounded Arrow batch processing."""

import pickle
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmill.llm.arrays import bounded_slices
from eventmill.operators.components import connected_components
from eventmill.operators.joins import find_hot_keys_from_counts, salted_join
from eventmill.scratch import materialize
from eventmill.sources.tables import read_table

DOC_KEY = ["doc_order", "text_hash"]
MAX_ID = 2**63 - 1
TEXT_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_ROW = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII input uses the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns followed by ``columns``. The key is non-null and unique except for duplicate rows."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return docs.select(
        doc_order.alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *columns
    )


def order_to_id(order_col: str) -> Column:
    """Convert a sort key such as ``doc_order`` back to its id, mapping the ``MAX_ID`` sentinel to null."""
    return F.nullif(F.col(order_col), F.lit(MAX_ID))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the third of ids held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def passthrough_columns(
    keep: Sequence[str], result_names: Sequence[str]
) -> list[Column]:
    """Return the columns named in ``keep``, excluding any replaced by a column in ``result_names``."""
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in keep
        if name.lower() not in result_names
    ]


def split_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to bound the size of derived arrays."""
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        yield from (
            batch[row_slice] for row_slice in bounded_slices(row_bytes, target_bytes)
        )


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str],
    also: Sequence[str] = (),
    bytes_at_once: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply ``batch_fn(texts, *also)`` to Arrow arrays, returning the ``keep`` columns plus the results in ``schema``."""
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types
    docs = docs.withColumn("text", F.col("text").cast("string"))
    passthrough_schema = docs.select(
        passthrough_columns(keep, result_schema.names)
    ).schema.toNullable()
    passthrough_names = passthrough_schema.names
    output_names = [*passthrough_schema.names, *result_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, bytes_at_once):
            columns = batch_fn(
                batch["text"].cast(pa.string()).fill_null(""),
                *(batch[name] for name in also)
            )
            result_arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(columns, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in passthrough_names), *result_arrays],
                output_names,
            )

    input_columns = passthrough_columns(
        list(dict.fromkeys([*passthrough_names, "text", *also])), ()
    )
    return docs.select(input_columns).mapInArrow(
        process_batches, StructType([*passthrough_schema, *result_schema])
    )


class _PickledByValue:
    """Wrapper that unpickles as the wrapped value. A plain broadcast would pickle the value's class by reference."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its connected ``component`` over ``a``-``b`` edges and that component's minimum ``first_id``."""
    members = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("size")
    )
    hot_keys = find_hot_keys_from_counts(components, ["component"], F.col("size"))
    labeled = salted_join(members, components, ["component"], hot=hot_keys).select(
        "node", "component", "component_id"
    )
    return nodes.join(labeled, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )
