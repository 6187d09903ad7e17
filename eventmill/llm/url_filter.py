"""URL allowlist and blocklist filtering, using a broadcast trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.arrays import bounded_slices
from eventmill.llm.documents import ascii_lower, passthrough_columns, share
from eventmill.scratch import materialize
from eventmill.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULE_CHARS_PER_TRIE = 10_000_000
_RESULT_COLUMNS = ["host", "path", "rule", "verdict"]
# Sentinel trie keys for a host's path subtree and a node's rules. They cannot collide with a label or segment.
_PATHS, _RULES = 0, 1


class Rule(NamedTuple):
    """A ``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


CRAWL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


class RuleTrie:
    """A nested-dict trie keyed by reversed host labels, then full path segments, then a trailing segment prefix."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = {}
        for verdict, host, path in rules:
            if (
                verdict not in (ALLOW, BLOCK)
                or not host
                or "/" in host
                or path[:1] not in ("", "/")
            ):
                raise ValueError(f"Not a rule: {(verdict, host, path)}")
            host = host.encode().lower().decode()
            *segments, prefix = path.split("/")
            node = self.root
            for key in (
                *reversed(host.split(".")),
                _PATHS,
                *segments,
                _RULES,
                len(prefix),
            ):
                node = node.setdefault(key, {})
            node[prefix] = max(
                node.get(prefix, ()),
                (len(host + path), len(host), verdict, host + path),
            )

    def longest_match(self, host: str, path: str) -> tuple | None:
        """Return the highest-precedence matching rule as (length, host length, verdict, rule), or None."""
        return max(self._fitting(host, path.split("/")), default=None)

    def _fitting(self, host: str, segments: list[str]) -> Iterator[tuple]:
        host_node = self.root
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(label)) is None:
                return
            path_node = host_node.get(_PATHS)
            for segment in segments:
                if path_node is None:
                    break
                for prefix_length, rules in path_node.get(_RULES, {}).items():
                    if rule := rules.get(segment[:prefix_length]):
                        yield rule
                path_node = path_node.get(segment)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching crawl rule, and allow/block verdict."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), CRAWL_RULES)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
    chars_per_trie: int = RULE_CHARS_PER_TRIE,
) -> DataFrame:
    """Return the ``host``, ``path``, longest matching ``rule`` and ``verdict`` for each row's ``url``.

    The host is the text between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lowercased. A null URL, or
    one without ``://``, has an empty host and path. If no rule matches, the verdict is ``default``. Ties on rule
    length prefer the longer host, then block over allow. Rule sets larger than ``chars_per_trie`` characters are
    split across multiple tries, each applied in a separate pass, so no broadcast exceeds that size.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    passthrough = F.struct(*passthrough_columns(keep, _RESULT_COLUMNS))
    df = pages.select(
        passthrough.alias("carried"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    rule_lengths = np.array([len(rule.host + rule.path) for rule in rules], np.int64)
    first_chunk, *remaining_chunks = list(
        bounded_slices(rule_lengths, chars_per_trie)
    ) or [slice(0)]
    df = df.withColumn("match", _longest_match(pages.sparkSession, rules[first_chunk]))
    for chunk in remaining_chunks:
        best_match = F.greatest(
            "match", _longest_match(pages.sparkSession, rules[chunk])
        )
        df = materialize(df).withColumn("match", best_match)
    verdict = F.coalesce("match.verdict", F.lit(default))
    return df.select(
        "carried.*", "host", "path", "match.rule", verdict.alias("verdict")
    )


def _longest_match(spark: SparkSession, rules: Sequence[Rule]) -> Column:
    trie = share(spark, RuleTrie(rules))
    fields = {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }

    @F.arrow_udf("struct<length: int, host_length: int, verdict: string, rule: string>")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            pa.struct(fields),
        )

    return match_rules("host", "path")
