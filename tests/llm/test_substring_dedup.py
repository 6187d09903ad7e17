"""Test the FM-index and substring deduplication against brute-force references. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmill.llm import substring_dedup
from eventmill.llm.fm_index import FMIndex, WaveletTree
from eventmill.llm.substring_dedup import SUBSTRING_DEDUP_SQL, remove_repeated_spans
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, collect_sorted_rows

SEQUENCES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 5), st.lists(st.integers(1, 3), max_size=40)),
    min_size=1,
    max_size=6,
)


def pack_sequences(sequences):
    symbols = np.array(
        [symbol for _, sequence in sequences for symbol in sequence], np.int64
    )
    return (
        symbols,
        np.array([len(sequence) for _, sequence in sequences]),
        np.array([doc_id for doc_id, _ in sequences]),
    )


def deduplicate_by_brute_force(texts, ngram_size):
    seen_ngrams, deduplicated_texts = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(ngram_size)
        }
        deduplicated_texts.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_positions)
        )
        seen_ngrams.update(ngrams)
    return list(enumerate(deduplicated_texts))


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(0).integers(0, 11, 192)
    tree = WaveletTree(symbols, 13)
    positions = np.arange(193)
    for symbol in range(13):
        expected = (symbols < symbol).sum() + np.append(0, np.cumsum(symbols == symbol))
        assert (
            tree.sorted_rank(np.full(193, symbol), positions).tolist()
            == expected.tolist()
        )


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY)
def test_matching_statistics_return_longest_match_in_earlier_documents(corpus, queries):
    def longest_match_length(sequence, query_doc_id):
        earlier_docs = [
            bytes(other) for doc_id, other in corpus if doc_id < query_doc_id
        ]
        return sum(
            any(bytes(sequence[: i + 1]) in other for other in earlier_docs)
            for i in range(len(sequence))
        )

    statistics = FMIndex(*pack_sequences(corpus), alphabet=4).matching_statistics(
        *pack_sequences(queries)
    )
    assert statistics.tolist() == [
        longest_match_length(query[i:], doc_id)
        for doc_id, query in queries
        for i in range(len(query))
    ]


def test_removes_only_exact_cross_document_spans_of_at_least_fifty_words(spark):
    passage = generate_text(0, 50).split()
    texts = [
        " ".join(passage),
        "first\t" + "\r\n".join(passage) + "\x0b last",
        " ".join(passage[1:]) + " other",
        " ".join(passage).upper(),
        "\u00a0".join(passage),
        f"{generate_text(1, 60)} {generate_text(1, 60)}",
    ]
    rows = collect_by_id(remove_repeated_spans(create_documents_df(spark, texts)))
    assert [rows[doc_id].n_removed for doc_id in range(6)] == [0, 50, 0, 0, 0, 0]
    assert (rows[1].kept_text, rows[1].removed_spans, rows[4].n_words) == (
        "first last",
        [(1, 51)],
        1,
    )


@pytest.mark.parametrize(("size", "crowded"), [(3, False), (20, False), (20, True)])
def test_deduplication_of_spliced_texts_matches_brute_force(
    spark, monkeypatch, size, crowded
):
    if crowded:
        for name, value in {
            "_BALANCING_SAMPLE": 1.0,
            "_COMMON_RUN_USES": 8,
            "_PASSAGES_PER_ANCHOR": 3,
        }.items():
            monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(size)
    source_words = generate_text(1, 400, vocabulary=30).split()
    spans_per_doc = [
        [source_words[i : i + rng.randrange(45)] for i in rng.sample(range(400), 4)]
        for _ in range(120)
    ]
    texts = [
        " ".join(word for span in spans for word in span) for spans in spans_per_doc
    ]
    texts += [
        *texts[:10],
        "la " * 300,
        "la " * 150 + "end",
        None,
        "",
        *(generate_text(n, 200, vocabulary=2) for n in range(9)),
    ]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, texts), size, words_per_shard=2_000
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "kept_text"
    ) == deduplicate_by_brute_force(texts, size)


def test_rows_do_not_match_against_same_or_null_doc_ids(spark):
    first_text = generate_text(1, 60)
    second_text = generate_text(2, 60)
    docs_df = create_documents_df(
        spark,
        [
            (-5, first_text),
            (-5, first_text),
            (None, first_text),
            (None, second_text),
            (7, second_text),
            (7, first_text),
        ],
    )
    expected = [(-5, 0), (-5, 0), (7, 0), (7, 60), (None, 60), (None, 60)]
    assert (
        collect_sorted_rows(remove_repeated_spans(docs_df), "doc_id", "n_removed")
        == expected
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        substring_dedup.substring_dedup(spark, sample_dir),
        sample_dir,
        SUBSTRING_DEDUP_SQL,
    )
