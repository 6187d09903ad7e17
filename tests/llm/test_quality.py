"""Tests for the line CRF against brute force and document scores on held-out labels. Inline low-quality text is synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmill.llm.crf import LinearChainCRF, fit_crf
from eventmill.llm.documents import is_held_out, read_documents
from eventmill.llm.quality import document_quality, fit_quality_model, score_quality
from eventmill.sources.tables import read_table, create_small_dataframe
from tests.llm.support import collect_by_id, create_documents_df
from tests.support import read_rows, collect_sorted_rows


def compute_labelling_probabilities(model, features):
    """Return all possible label sequences for one chain and their probabilities."""
    length = len(features)
    scores = features @ model.weights
    unary_scores = [
        scores[i, 0] + scores[max(i - 1, 0), 1] + scores[min(i + 1, length - 1), 2]
        for i in range(length)
    ]
    labellings = np.array(list(product((0, 1), repeat=length)))
    potentials = np.exp(
        labellings @ unary_scores
        + model.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
    )
    return labellings, potentials / potentials.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 2, 4])
    model = LinearChainCRF(rng.normal(size=(3, 3)), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    distributions = [
        compute_labelling_probabilities(model, chain)
        for chain in np.split(features, np.cumsum(lengths)[:-1])
    ]
    expected = np.concatenate(
        [probabilities @ labellings for labellings, probabilities in distributions]
    )
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_fitted_crf_is_local_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(40, 2))
    labels = (features[:, 0] + rng.normal(size=40) > 0).astype(int)

    def objective(model):
        total = -((model.weights**2).sum() + (model.transitions**2).sum()) / 2
        for chain, chain_labels in zip(
            np.split(features, 8), np.split(labels, 8), strict=True
        ):
            labellings, probabilities = compute_labelling_probabilities(model, chain)
            total += np.log(probabilities[(labellings == chain_labels).all(axis=1)][0])
        return total

    fitted_model = fit_crf(features, labels, np.full(8, 5))
    for _ in range(30):
        perturbations = (
            rng.normal(scale=0.02, size=shape) for shape in ((2, 3), (2, 2))
        )
        assert objective(
            LinearChainCRF(
                fitted_model.weights + next(perturbations),
                fitted_model.transitions + next(perturbations),
            )
        ) < objective(fitted_model)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = collect_by_id(document_quality(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]]
            for label in read_rows(sample_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.9
        )

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, sample_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = dict(
        collect_sorted_rows(document_quality(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows.items()}
    )


def test_classifies_mixed_quality_lines_and_weights_scores_by_length(spark, sample_dir):
    model = fit_quality_model(
        read_documents(spark, sample_dir), read_table(spark, sample_dir, "labels")
    )
    high_quality_ids = {
        label["doc_id"] for label in read_rows(sample_dir, "labels") if label["quality"]
    }
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    prose_lines = [
        line for text in texts for line in text.split("\n") if len(line) > 300
    ][:4]
    lines = [
        *prose_lines,
        *(line.upper().replace(" ", "!! ") for line in prose_lines[:3]),
    ]
    row = score_quality(create_documents_df(spark, ["\n".join(lines)]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 4 + [False] * 3
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = create_documents_df(spark, ["some text", None, "more"])
    labels_df = create_small_dataframe(
        spark,
        [(0, 0), (0, 1), (1, None), (None, 1), (9, 1)],
        "doc_id long, quality int",
    )
    assert (
        collect_sorted_rows(
            score_quality(docs, fit_quality_model(docs, labels_df)), "score"
        )
        == [(0.5,)] * 3
    )
