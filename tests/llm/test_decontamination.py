"""Tests for benchmark contamination detection. Inline questions and documents are synthetic."""

import re

import pytest

from eventmill.llm import decontamination
from eventmill.llm.decontamination import (
    benchmark_contamination,
    flag_contaminated,
    render_templates,
)
from eventmill.sources.tables import create_small_dataframe
from tests.llm.support import (
    assert_no_python_execution,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import get_final_plan, read_rows, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the mill while {1} rides {4} {5} past the great weiß barn, and later {2} "
    "wonders how many more {6} than {3} the others have covered."
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", "Tobin", "Mira", 12, 30, "km", "steps"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, ORIGINAL_QUESTION),
    (3, "which river runs below the moor"),
    (4, "what is it"),
    (5, None),
]
BENCHMARK_ITEMS += [
    (6, " ".join(map(str, range(100, 120)))),
    (None, generate_text(5, 30)),
]

CASES = {
    "word for word": (ORIGINAL_QUESTION, [1], False),
    "upper case": (ORIGINAL_QUESTION.upper(), [1], False),
    "lower case, other spacing": (
        ORIGINAL_QUESTION.lower().replace(" ", " \n ").replace(",", ";"),
        [1],
        False,
    ),
    "other parameters": (
        QUESTION_TEMPLATE.format(
            "Olek", "Ruth", "Olek", "seven", "1,200.5", "miles", "steps"
        ),
        [1],
        True,
    ),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Olek", "Ruth", "Ines", 7, 9, "miles", "steps"),
        [],
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Olek", "Olek", "Olek", 7, 9, "miles", "steps"),
        [],
        False,
    ),
    "a shared phrase": ("rides 30 km past the great weiß barn, and later", [], False),
    "a short item": ("Which river runs below the moor?".lower(), [3], False),
    "a common phrase": ("what is it", [], False),
    "the same figures": (" ".join(map(str, range(100, 120))), [6], False),
    "other figures": (" ".join(map(str, range(500, 560))), [], False),
}


def test_replaces_values_with_typed_placeholders(spark):
    text = "Yesterday Émile paid $3.50 for two kg, and he waited a minute or 10 minutes at NASA."
    template = "<name> <name> paid <unit> <number> for <number> <unit> and <pronoun> waited a minute or <number> <unit>"
    assert collect_sorted_rows(
        render_templates(create_documents_df(spark, [text])), "template"
    ) == [(f"{template} at nasa",)]


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_flags_copies_and_consistently_reparameterised_variants(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", filter_words)
    texts = [
        f"{generate_text(seed, 40)} {text} {generate_text(seed + 50, 40)}"
        for seed, (text, _, _) in enumerate(CASES.values(), 10)
    ]
    docs = create_documents_df(
        spark, [*texts, (100, ORIGINAL_QUESTION.title()), (101, generate_text(5, 30))]
    )
    rows = collect_by_id(
        flag_contaminated(
            docs,
            create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string"),
        )
    )
    actual = {
        name: (rows[doc_id].item_ids, rows[doc_id].reparameterised)
        for doc_id, name in enumerate(CASES)
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}
    assert (rows[100].item_ids, rows[100].coverage) == ([1], 1.0)
    assert (rows[101].contaminated, rows[101].n_items, rows[101].item_ids) == (
        True,
        1,
        [],
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        create_documents_df(spark, [ORIGINAL_QUESTION]),
        create_small_dataframe(spark, [], "item_id long, text string"),
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == [(0, False)]


def test_query_matches_substring_search(spark, sample_dir, stored_plans):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = [
        (row["item_id"], normalize_text(row["text"]))
        for row in read_rows(sample_dir, "benchmark")
    ]
    docs = [
        (row["doc_id"], normalize_text(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, [item_id for item_id, item_text in items if item_text in text])
        for doc_id, text in docs
    )
    result_df = benchmark_contamination(spark, sample_dir)
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == expected and any(
        item_ids for _, item_ids in expected
    )
    assert_no_python_execution([*stored_plans, get_final_plan(result_df)])


def test_matching_is_case_insensitive(spark):
    variants = [
        "Which river runs below the moor?",
        "Which River Runs Below The Moor",
        ORIGINAL_QUESTION.title(),
    ]
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(1, 20)} {variant} {generate_text(2, 20)}"
            for variant in variants
        ],
    )
    flagged_df = flag_contaminated(
        docs,
        create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string"),
    )
    expected = [(0, [3], 1.0, False), (1, [3], 1.0, False), (2, [1], 1.0, False)]
    assert (
        collect_sorted_rows(
            flagged_df, "doc_id", "item_ids", "coverage", "reparameterised"
        )
        == expected
    )


def test_match_extends_across_number_heavy_spans(spark):
    weights_template = "{} has {} kg, {} has {} kg, {} has {} kg. What is the total?"
    scores_template = "add up all the points that {} scored in the games of last spring and early summer: {}"
    items = [
        (1, weights_template.format("Tom", 5, "Ann", 7, "Bob", 9)),
        (2, scores_template.format("Tom", "1 2 3 4 5 6 7 8 8")),
    ]
    texts = [
        weights_template.format("Joe", 2, "Sue", 3, "Max", 4),
        weights_template.format("Joe", 2, "Joe", 3, "Max", 4),
        "Joe has 2 kg, Sue has 3 kg, Max has 4 kg.",
        scores_template.format("Joe", "11 12 13 14 15 16 17 18 19"),
    ]
    docs = create_documents_df(
        spark,
        [f"{generate_text(1, 20)} {text} {generate_text(2, 20)}" for text in texts],
    )
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    actual = collect_sorted_rows(
        flag_contaminated(docs, benchmark_df),
        "doc_id",
        "item_ids",
        "coverage",
        "reparameterised",
    )
    assert actual == [
        (0, [1], 1.0, True),
        (1, [], 0.0, False),
        (2, [], 0.0, False),
        (3, [2], 22 / 26, True),
    ]
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs, benchmark_df), "doc_id"
    ) == [(1,), (2,)]
