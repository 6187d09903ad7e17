"""Test prefix BPE against tiktoken. Hand-written texts are synthetic."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmill.llm import tokenization
from eventmill.llm.prefix_bpe import SPLIT_PATTERN, EncodedText, PrefixEncoder
from eventmill.sources.tables import create_small_dataframe
from tests.llm.support import create_documents_df, generate_text
from tests.support import read_rows, collect_sorted_rows

FRAGMENTS = [
    *"a' \n\t-=.7lvesé\x00\x1c\x85\u00a0\u2028\u0301日😀",
    "the",
    "ing",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(spark):
    return tokenization.load_encoder(spark)


@pytest.fixture(scope="module")
def expected_ids(encoder):
    return build_tiktoken_encoder(encoder.ranks)


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x7FF)))
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


@settings(max_examples=100, deadline=None, database=None)
@given(
    texts=st.lists(
        TEXT_STRATEGY
        | st.text("ab", min_size=60, max_size=70)
        | st.integers(60, 70).map("=".__mul__)
    )
)
def test_batched_texts_are_encoded_independently(encoder, expected_ids, texts):
    assert encoder.encode_all(texts).tolist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("unit", ["a", "-", "=-", "ab", " ", "0", "日本"])
def test_encoding_of_long_repetitive_text_matches_tiktoken(encoder, expected_ids, unit):
    assert encoder.encode(unit * 5_001).tolist() == expected_ids(unit * 5_001)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", max_size=30),
)
def test_supports_arbitrary_merge_order_and_unreachable_tokens(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token_bytes: rank for rank, token_bytes in enumerate(vocabulary)}
    assert PrefixEncoder(ranks).encode(text).tolist() == build_tiktoken_encoder(ranks)(
        text
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=TEXT_STRATEGY,
    edits=st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 5), TEXT_STRATEGY), max_size=4
    ),
)
def test_incremental_edits_and_appends_match_full_reencoding(
    encoder, expected_ids, text, edits
):
    encoded = EncodedText(encoder, text)
    for offset, length, replacement in edits:
        encoded.replace(
            min(offset, len(text)), min(offset + length, len(text)), replacement
        )
        text = text[:offset] + replacement + text[offset + length :]
        assert (encoded.text, encoded.ids()) == (text, expected_ids(text))
    assert encoded.last_tokens() == EncodedText(encoder, text).last_tokens()


def test_append_encodes_only_new_bytes(encoder):
    assert EncodedText(encoder, "x" * 10_000).append("yz") == 2


def test_apply_edits_reencodes_only_near_the_edit(spark, encoder, expected_ids):
    text = generate_text(0, 2_000)
    encoded_df = tokenization.encode_for_editing(
        create_documents_df(spark, [text, text, None]), encoder
    )
    edits = [(0, 500, 510, "néw"), (1, None, None, "s end"), (2, 4, 2, None)]
    edits_df = create_small_dataframe(
        spark, edits, "doc_id long, start int, stop int, replacement string"
    )
    rows = (
        tokenization.apply_edits(encoded_df.join(edits_df, "doc_id"), encoder)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        text[:500] + "néw" + text[510:],
        text + "s end",
        "",
    ]
    assert all(
        row.token_ids == expected_ids(row.text) and row.n_encoded < 20 for row in rows
    )


def test_decoding_returns_bytes_or_null_for_invalid_ids(spark, encoder, expected_ids):
    token_id_lists = [
        expected_ids("é 😀"),
        expected_ids("😀")[:1],
        [],
        None,
        [1, None],
        [-1],
        [len(encoder.ranks)],
    ]
    tokens_df = create_small_dataframe(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = tokenization.decode_documents(
        tokens_df.withColumn("decoded", F.lit(0)), encoder
    )
    assert [value for _, value in collect_sorted_rows(decoded_df)] == [
        "é 😀".encode(),
        b"\xf0\x9f\x98",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, expected_ids):
    def build_expected_row(doc):
        token_ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        )
        return (doc["doc_id"], len(token_ids), *digests)

    expected = sorted(map(build_expected_row, read_rows(sample_dir, "documents")))
    assert (
        collect_sorted_rows(tokenization.bpe_round_trip(spark, sample_dir)) == expected
    )
