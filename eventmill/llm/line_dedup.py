"""Line-level deduplication: remove boilerplate lines shared by many documents, using only DataFrame functions.

``drop_frequent_lines`` cleans a single table. To process a corpus incrementally, maintain a ``LineCountStore``, call
``add_documents`` for each new batch, and call ``drop_indexed_frequent_lines`` on the documents to be cleaned.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.documents import (
    DOC_KEY,
    ascii_lower,
    passthrough_columns,
    select_with_doc_key,
    read_documents,
    text_or_empty,
)
from eventmill.llm.line_runs import LineCountStore
from eventmill.operators.joins import semi_join
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.tables import write_table

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = drop_frequent_lines(
        read_documents(spark, data_dir), min_docs=10, min_chars=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def drop_frequent_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Drop all lines whose key has at least ``min_chars`` characters and occurs in at least ``min_docs`` documents.

    Text is split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A to Z lower-cased.
    Each row gets ``n_lines``, ``n_dropped`` and ``kept_text``; a null or empty text is kept as one empty line.
    Duplicate rows count as one document. Line counts are added to the store in ``batches`` batches and lines are
    dropped only after the last one, so the result does not depend on the batch count.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    folder = create_scratch_folder(docs.sparkSession, "lines")
    batched_lines = _hash_lines(docs, min_chars).withColumn(
        "batch", F.pmod(F.hash(*DOC_KEY), F.lit(batches))
    )
    lines = write_table(batched_lines, f"{folder}/lines", partition_by=["batch"])
    store = LineCountStore(docs.sparkSession, f"{folder}/runs", min_docs)
    for batch_id in range(batches):
        store.add(
            batch_id, _count_docs_per_line(lines.filter(F.col("batch") == batch_id))
        )
    return _remove_frequent_lines(docs, lines.drop("batch"), store, keep)


def add_documents(
    store: LineCountStore, batch_id: int, docs: DataFrame, min_chars: int = 1
) -> None:
    """Add the line counts of a new batch of documents to ``store``. A document must appear in only one batch."""
    store.add(batch_id, _count_docs_per_line(_hash_lines(docs, min_chars)))


def drop_indexed_frequent_lines(
    store: LineCountStore, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Drop lines as ``drop_frequent_lines`` does, using the counts already accumulated in ``store``."""
    return _remove_frequent_lines(docs, _hash_lines(docs, min_chars=0), store, keep)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, zero-based index (``place``) and 128-bit key hash of lines that meet ``min_chars``."""
    lines = select_with_doc_key(docs, text_or_empty().alias("text")).select(
        *DOC_KEY, F.posexplode(_split_lines()).alias("place", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace))).filter(
        F.length("line") >= min_chars
    )
    return lines.select(
        *DOC_KEY, "place", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _count_docs_per_line(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash").agg(F.count_distinct(*DOC_KEY).alias("n_docs"))


def _remove_frequent_lines(
    docs: DataFrame, lines: DataFrame, store: LineCountStore, keep: Sequence[str]
) -> DataFrame:
    """Remove frequent lines. Only their positions are grouped by document, so the full texts are shuffled once."""
    dropped_lines = semi_join(lines, materialize(store.frequent()))
    dropped_positions = dropped_lines.groupBy(*DOC_KEY).agg(
        F.collect_set("place").alias("places")
    )
    passthrough = F.struct(
        *passthrough_columns(keep, ["n_lines", "n_dropped", "kept_text"])
    )
    texts = select_with_doc_key(
        docs, text_or_empty().alias("text"), passthrough.alias("carried")
    )
    joined = texts.join(
        dropped_positions.hint("shuffle_hash"), DOC_KEY, "left"
    ).withColumn("lines", _split_lines())
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    return joined.select(
        "carried.*",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("kept_text"),
    )
