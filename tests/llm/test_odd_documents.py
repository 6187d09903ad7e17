"""Edge-case tests for every text operator and pipeline stage, using only synthetic documents.

Covers nulls, duplicates, very long texts, column name collisions and empty input.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventmill.llm import (
    decontamination,
    language_id,
    licenses,
    line_dedup,
    quality,
    simhash,
    substring_dedup,
)
from eventmill.llm.license_templates import standard_templates
from eventmill.llm.tokenization import encode_documents, load_encoder
from eventmill.sources.tables import create_small_dataframe, write_table
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_sorted_rows

ROWS = [
    (0, None, None, None, None),
    (1, "", "en", "a", 0),
    (2, " \n\t\n", "en", "a", 4),
    (3, generate_text(3, 80), "en", "a", None),
    (3, generate_text(3, 80), "en", "a", None),
    (None, generate_text(4, 80), "de", None, 1),
    (5, generate_text(5, 120_000), "en", "b", 1),
    (6, "x" * 300_000, "de", "b", 1),
    (7, "1," * 50_000 + "a\n" * 20_000, None, "b", 1),
    (-8, "\x00 😀 İ \ufeff\u2028", "en", "b", 1),
]
CONFLICTING_COLUMNS = """score lang_pred kept_text n_lines doc_order text_hash node component_id row others carried rank count
    tokens values size spans places label _salt a.b""".split()


def score_quality(docs):
    return quality.score_quality(
        docs,
        quality.fit_quality_model(
            docs, docs.selectExpr("doc_id", "doc_id % 2 quality")
        ),
    )


OPERATORS = {
    "decontamination": lambda docs: decontamination.flag_contaminated(
        docs, docs.filter("doc_id < 4").selectExpr("doc_id AS item_id", "*")
    ),
    "line_dedup": line_dedup.drop_frequent_lines,
    "quality": score_quality,
    "tokenization": lambda docs: encode_documents(
        docs, load_encoder(docs.sparkSession)
    ),
    "licenses": lambda docs: licenses.scan_licenses(docs, standard_templates()),
    "substring_dedup": substring_dedup.remove_repeated_spans,
    "simhash": simhash.simhash_groups,
    "language_id": lambda docs: language_id.identify_languages(
        docs, language_id.fit_language_model(docs)
    ),
}


@pytest.fixture(
    scope="module", params=[ROWS, ROWS[:2], []], ids=["odd", "wordless", "empty"]
)
def docs(request, spark, tmp_path_factory):
    df = create_small_dataframe(spark, request.param, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    return write_table(df, str(tmp_path_factory.mktemp("documents")))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, name):
    output_ids = OPERATORS[name](docs).toArrow()["doc_id"].to_pylist()
    assert Counter(output_ids) == Counter(
        row.doc_id for row in docs.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        # Document 6 is held out, so its only letter is out of vocabulary for every trained language.
        ("language_id", [0, 1, 2, 6]),
        ("line_dedup", []),
        ("simhash_near_dedup", [1, 2, 3]),
        ("benchmark_decontamination", []),
    ],
)
def test_stage_preserves_schema_and_column_values(spark, docs, tmp_path, name, dropped):
    write_table(docs.withColumn("lang", F.lit("en")), f"{tmp_path}/documents.parquet")
    write_table(
        create_small_dataframe(
            spark, [(0, generate_text(9, 30))], "item_id long, text string"
        ),
        f"{tmp_path}/benchmark.parquet",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    before, after = (
        Counter(collect_sorted_rows(df.fillna("").drop("n_chars")))
        for df in (docs, result_df)
    )
    assert not after - before
    assert [row[0] for row in before - after] == [
        doc_id for doc_id in dropped if doc_id in {row[0] for row in before}
    ]


def test_tokenize_stage_round_trips_every_row(spark, docs, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.tokenize(spark, docs, str(tmp_path)), "round_trip"
        )
        == [(True,)] * docs.count()
    )
