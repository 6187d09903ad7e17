"""Synthetic document builders and reference implementations shared across tests."""

import random
import re

from eventmill.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or explicit (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate synthetic lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdfgkprtvz")
    return " ".join(
        "o" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def compute_component_ids(n_nodes, edges):
    """Return the minimum node ID in the connected component of each node from 0 to ``n_nodes - 1``."""
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = parent[a] = parent[b] = low
    return [find_root(node) for node in range(n_nodes)]


def assert_no_python_execution(plans):
    assert plans and not [
        plan
        for plan in plans
        if re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan)
    ]
