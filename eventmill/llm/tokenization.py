"""Byte-level BPE tokenization for DataFrames: encode text, edit encoded text, and decode token ids.

Each job runs in a single pass without a shuffle. The vocabulary is size-checked and broadcast.
"""

import os
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm import arrays
from eventmill.llm.documents import (
    passthrough_columns,
    map_texts,
    read_documents,
    share,
)
from eventmill.llm.prefix_bpe import SPLIT_PATTERN, EncodedText, PrefixEncoder

RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY = 1_000_000
_TEXT_BYTES_PER_BATCH = 2 << 20
_EDITABLE_SCHEMA = "token_ids array<int>, last_tokens array<int>"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        read_documents(spark, data_dir), load_encoder(spark), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_encoder(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> PrefixEncoder:
    """Load an encoder from a rank file, defaulting to ``RANK_FILE`` under ``$TOKENIZER_DIR``.

    A local path is read on the driver, and a URI with a scheme is read through Spark.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).take(MAX_VOCABULARY + 1)]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.readlines()
    if len(lines) > MAX_VOCABULARY:
        raise ValueError(
            f"{path} has more than {MAX_VOCABULARY} lines and is no vocabulary"
        )
    return PrefixEncoder.from_lines(lines, pattern)


def encode_documents(
    docs: DataFrame,
    encoder: PrefixEncoder,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``n_tokens`` and ``token_ids``. A null or empty text has no tokens.

    ``with_decoded`` adds a ``decoded`` column with the bytes decoded from the ids, computed in the same pass.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)

    def encode_batch(texts: pa.Array) -> list:
        ids = broadcast_encoder.value.encode_all(texts.to_pylist())
        n_tokens = arrays.list_lengths(ids)
        return (
            [n_tokens, ids, _decode_token_ids(ids, broadcast_encoder.value)]
            if with_decoded
            else [n_tokens, ids]
        )

    schema = "n_tokens long, token_ids array<int>" + ", decoded binary" * with_decoded
    return map_texts(
        docs, encode_batch, schema, keep, bytes_at_once=_TEXT_BYTES_PER_BATCH
    )


def decode_documents(
    df: DataFrame, encoder: PrefixEncoder, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes, or null if the list is null or contains a null or unknown id."""
    broadcast_encoder = share(df.sparkSession, encoder)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, broadcast_encoder.value)

    return df.select(
        *passthrough_columns(keep, ["decoded"]), decode("token_ids").alias("decoded")
    )


def encode_for_editing(
    docs: DataFrame, encoder: PrefixEncoder, keep: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Return ``token_ids`` and ``last_tokens``, the state (one token per byte) that ``apply_edits`` resumes from."""
    broadcast_encoder = share(docs.sparkSession, encoder)

    def encode_batch(texts: pa.Array) -> list:
        encoded = [
            EncodedText(broadcast_encoder.value, text) for text in texts.to_pylist()
        ]
        return [
            [text.ids() for text in encoded],
            [text.last_tokens() for text in encoded],
        ]

    return map_texts(docs, encode_batch, _EDITABLE_SCHEMA, keep)


def apply_edits(
    df: DataFrame, encoder: PrefixEncoder, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace the characters in ``[start, stop)`` with ``replacement`` in rows produced by ``encode_for_editing``.

    Returns the updated ``text``, ``token_ids`` and ``last_tokens``, plus ``n_encoded``, the number of re-encoded
    bytes. A position that is null or past the end is treated as the end of the text, so two null positions append.
    A null replacement is treated as an empty string.
    """
    broadcast_encoder = share(df.sparkSession, encoder)

    def edit_row(
        text: str,
        last_tokens: list | None,
        start: int | None,
        stop: int | None,
        repl: str | None,
    ) -> tuple:
        start, stop = (
            len(text) if pos is None else min(max(pos, 0), len(text))
            for pos in (start, stop)
        )
        encoded = EncodedText(broadcast_encoder.value, text, last_tokens)
        n_encoded = encoded.replace(start, max(start, stop), repl or "")
        return encoded.text, encoded.ids(), encoded.last_tokens(), n_encoded

    def edit_batch(*columns: pa.Array) -> list:
        return list(
            zip(
                *map(edit_row, *(column.to_pylist() for column in columns)), strict=True
            )
        )

    input_cols = ["last_tokens", "start", "stop", "replacement"]
    return map_texts(
        df,
        edit_batch,
        f"text string, {_EDITABLE_SCHEMA}, n_encoded long",
        keep,
        also=input_cols,
    )


def _decode_token_ids(ids: pa.ListArray, encoder: PrefixEncoder) -> pa.Array:
    flat = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(encoder.spellings))),
        flat,
        None,
    )
    joined = pc.binary_join(
        arrays.to_list_array(
            encoder.spelling_array.take(valid_ids), arrays.list_lengths(ids)
        ),
        b"",
    )
    return pc.if_else(ids.is_valid(), joined, None)
