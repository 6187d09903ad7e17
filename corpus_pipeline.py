"""Five-stage pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``benchmark`` tables.
Every stage except the last preserves its input columns, regardless of their names. Null text is treated as an
empty string, nulls in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.decontamination import drop_contaminated
from eventmill.llm.documents import is_held_out, read_documents
from eventmill.llm.language_id import fit_language_model, identify_languages
from eventmill.llm.line_dedup import drop_frequent_lines
from eventmill.llm.simhash import drop_near_duplicates
from eventmill.llm.tokenization import encode_documents, load_encoder
from eventmill.scratch import create_scratch_folder, scratch_scope
from eventmill.sources.tables import read_table, write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose top language probability is below ``MIN_LANGUAGE_SCORE``."""
    model = fit_language_model(read_documents(spark, sf_dir).filter(~is_held_out()))
    scored = identify_languages(_pack_columns(docs), model, keep=["text", "others"])
    return _unpack_columns(
        scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs, text=F.col("text")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. No documents are dropped."""
    cleaned = drop_frequent_lines(
        _pack_columns(docs), min_docs=10, min_chars=1, keep=["others"]
    )
    return _unpack_columns(
        cleaned,
        docs,
        text=F.col("kept_text"),
        n_chars=F.length("kept_text").cast("long"),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    with_digest = docs.select(
        "doc_id", "text", F.md5(F.concat_ws("", "text")).alias("digest")
    )
    encoded = encode_documents(
        with_digest, load_encoder(spark), keep=["doc_id", "digest"], with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        (F.md5("decoded") == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into the ``others`` struct to avoid name collisions with operator output."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(
    packed: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    return packed.select(
        [
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )
