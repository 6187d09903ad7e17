"""Tests for language ID against a reference implementation and held-out documents. Short texts are synthetic."""

import math
import pickle
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmill.llm.documents import is_held_out, read_documents
from eventmill.llm.language_id import (
    fit_language_model,
    identify_languages,
    language_id,
)
from eventmill.sources.tables import create_small_dataframe
from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tests.support import read_rows, collect_sorted_rows

TRAINING_TEXTS = {
    "en": "The weather was thinking of nothing, and the other thing with the weather.",
    "de": "Die Größe der Schönheit und die Freiheit, schön und schwer.",
}


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def plain_prediction(text):
    def tokenize(raw_text):
        return re.findall(r"[^\W\d_]+", raw_text.lower())

    def count_features(raw_text, ngram_size):
        return Counter(
            feature
            for word in tokenize(raw_text)
            for feature in features(word, ngram_size)
        )

    log_scores = Counter()
    for word in tokenize(text):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {
                lang: count_features(training_text, ngram_size)
                for lang, training_text in TRAINING_TEXTS.items()
            }
            if known_features := [
                f
                for f in features(word, ngram_size)
                if any(f in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    log_scores[lang] += np.mean(
                        [
                            math.log(counts[f] / counts.total() or 1e-7)
                            for f in known_features
                        ]
                    )
                break
    (best_lang, best_score), (_, second_score) = log_scores.most_common()
    return best_lang, pytest.approx(
        1
        / (1 + math.exp((second_score - best_score) / math.sqrt(len(tokenize(text))))),
        abs=1e-5,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, TRAINING_TEXTS["en"], "en"),
        (None, TRAINING_TEXTS["de"], "de"),
        (2, "zzz", None),
        (3, None, "fr"),
    ]
    return fit_language_model(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def test_scores_known_words_and_backs_off_to_ngrams(spark, model):
    texts = [
        "THE weather!",
        "und-die",
        "Schwachheit",
        "bathing",
        "the schöner 42 thinkers und",
        "o",
        "sie",
    ]
    rows = collect_by_id(identify_languages(create_documents_df(spark, texts), model))
    assert [
        (rows[doc_id].lang_pred, rows[doc_id].score) for doc_id in range(len(texts))
    ] == list(map(plain_prediction, texts))
    assert [rows[doc_id].lang_pred for doc_id in range(4)] == ["en", "de", "de", "en"]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    result_df = identify_languages(
        create_documents_df(spark, [None, "", "12 + 3 \u0301 😀", "日本語"]), model
    )
    assert collect_sorted_rows(result_df) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "de", 0.0),
    ]


def test_model_size_scales_with_feature_count_not_language_count(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5, vocabulary=10**6), f"l{doc_id}")
        for doc_id in range(1_000)
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    multilingual_model = fit_language_model(docs, max_features=200_000)
    assert len(pickle.dumps(multilingual_model)) < 30 * 200_000
    assert collect_sorted_rows(
        identify_languages(docs, multilingual_model), "doc_id", "lang_pred"
    ) == [(doc_id, lang) for doc_id, _, lang in rows]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    masked_lang = F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    read_documents(spark, sample_dir).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_by_id(language_id(spark, str(tmp_path)))
    held_out = [
        doc
        for doc in read_rows(sample_dir, "documents")
        if rows[doc["doc_id"]].held_out
    ]
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.98
    )
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in rows.values())
