"""Detect benchmark items in documents, even with changed numbers, names and units. Uses only DataFrame functions.

Both sides are normalized to templates that replace those values with typed placeholders, then joined on token window
hashes. Template matches that align an item with a document span count only if their placeholder bindings are consistent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.documents import (
    DOC_KEY,
    order_to_id,
    select_with_doc_key,
    read_documents,
    text_or_empty,
)
from eventmill.operators.joins import semi_join, salted_join
from eventmill.scratch import materialize
from eventmill.sources.tables import read_table

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
MIN_ITEM_TOKENS = 5
FILTER_WORDS = 1 << 22

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}+|\p{N}++|[\p{Sc}%°]"
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNIT_SIGNS = "$ € £ ¥ ₹ ¢ % °".split()
# These count as units only when they immediately follow a number.
_UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr mph kph kb mb gb usd eur gbp".split()
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer metre kilometre yard mile milligram gram kilogram ounce pound ton tonne
    milliliter liter litre cup pint gallon second minute hour day week month year cent dollar euro degree watt volt
""".split()
_UNIT_WORDS = [
    *_UNIT_SYMBOLS,
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    "inch",
    "inches",
    "foot",
    "feet",
]
# Pronouns change along with names, so they all map to the same template token.
_PRONOUNS = "he she him her his hers himself herself".split()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, whether it holds an item of ``benchmark``, word for word or with other parameters."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched ``item_ids``, maximum ``coverage`` and ``reparameterised`` flag."""
    matches_by_doc = find_benchmark_matches(docs, benchmark, **thresholds).groupBy(
        *DOC_KEY
    )
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    joined = select_with_doc_key(docs, "doc_id").join(summary, DOC_KEY, "left")
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all input columns."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark, **thresholds)
        .select(*DOC_KEY)
        .distinct()
    )
    return (
        select_with_doc_key(docs, F.struct("*").alias("row"))
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per document and ``item_id`` whose overlap reaches ``min_tokens`` or ``min_coverage`` of the item.

    A token counts if it is part of ``window`` consecutive tokens that match verbatim or as a template with consistent
    placeholder bindings, ignoring case, whitespace and punctuation. Items shorter than the window must match in full.
    Null items and items under ``MIN_ITEM_TOKENS`` tokens are skipped as too generic. Items with identical text are
    reported under their minimum id. ``reparameterised`` indicates that at least one placeholder value differs.
    A placeholder-heavy window counts as a template match only when aligned with a match that is not placeholder-heavy.
    """
    if window < MIN_ITEM_TOKENS:
        raise ValueError(f"window must be at least {MIN_ITEM_TOKENS}")
    item_windows = materialize(_build_item_windows(benchmark, window))
    sizes = [row.size for row in item_windows.select("size").distinct().collect()] or [
        window
    ]
    texts = _with_template(
        select_with_doc_key(docs, text_or_empty().alias("text"))
    ).withColumn("size", F.explode(F.lit(sizes)))
    doc_windows = _hash_windows(_build_token_windows(texts, DOC_KEY, window)).drop(
        "size", "wordy", "template"
    )
    candidates = materialize(_apply_bloom_filter(doc_windows, item_windows))
    matches = salted_join(candidates, item_windows, ["window_hash"]).withColumn(
        "extension", F.lit(False)
    )
    alignments = _alignments(_extend_matches(matches, docs, item_windows, window))

    def count_positions(positions: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(positions))))

    accepted = (
        F.when(
            _has_consistent_bindings(F.col("extended_bindings")),
            F.col("extended_places"),
        )
        .when(_has_consistent_bindings(F.col("bindings")), F.col("places"))
        .otherwise(F.col("verbatim_places"))
    )
    return (
        alignments.groupBy(*DOC_KEY, "item")
        .agg(
            count_positions(accepted).alias("n_matched"),
            count_positions(F.col("verbatim_places")).alias("n_verbatim"),
        )
        .select(
            order_to_id("doc_order").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            "n_matched",
            (F.col("n_matched") / F.col("item.n_tokens")).alias("coverage"),
            (F.col("n_matched") > F.col("n_verbatim")).alias("reparameterised"),
            *DOC_KEY,
        )
        .filter(
            (F.col("n_matched") >= min_tokens) | (F.col("coverage") >= min_coverage)
        )
    )


def render_templates(texts: DataFrame) -> DataFrame:
    """Return each ``text`` with its human-readable ``template``, for debugging matches."""
    tokenized = _with_tokens(texts.select(text_or_empty().alias("text")))
    return tokenized.select(
        "text",
        F.array_join(F.transform("values", _normalize_token), " ").alias("template"),
    )


def _with_tokens(texts: DataFrame) -> DataFrame:
    """Add the original ``tokens`` and their case-folded ``values``."""
    # If no word starts in lowercase, capitalization cannot identify names. Replace ß because it uppercases to SS.
    cased = F.when(
        F.col("text").rlike(r"(?<![\p{L}\p{M}])\p{Ll}"), F.col("text")
    ).otherwise(F.lower("text"))
    tokens = F.regexp_extract_all(
        F.replace(cased, F.lit("ß"), F.lit("ss")), F.lit(_TOKEN_PATTERN), 0
    )
    return texts.withColumn("tokens", tokens).withColumn(
        "values", F.transform("tokens", F.lower)
    )


def _with_template(texts: DataFrame) -> DataFrame:
    token_hashes = F.transform(
        "values", lambda value, at: F.xxhash64(_normalize_token(value, at))
    )
    return (
        _with_tokens(texts).withColumn("template", token_hashes).drop("text", "tokens")
    )


def _normalize_token(value: Column, at: Column) -> Column:
    """Return a token's placeholder, or its value if none applies. Capitalized words are names even at sentence start."""

    def is_numeral(word: Column) -> Column:
        return (word >= "0") & (word < ":")

    token = F.col("tokens")[at]
    prev_value = F.get("values", at - 1)
    is_unit = (
        value.isin(_UNIT_SIGNS)
        | is_numeral(prev_value)
        | prev_value.isin(_NUMBER_WORDS)
    )
    placeholder = (
        F.when(value.isin(_NUMBER_WORDS), NUMBER)
        .when(value.isin(_PRONOUNS), PRONOUN)
        .when(is_unit, UNIT)
    )
    return (
        F.when(
            value.isin(*_NUMBER_WORDS, *_PRONOUNS, *_UNIT_SIGNS, *_UNIT_WORDS),
            placeholder.otherwise(value),
        )
        .when(is_numeral(value), NUMBER)
        .when((token != value) & (token != F.upper(token)), NAME)
        .otherwise(value)
    )


def _is_placeholder(token_hash: Column) -> Column:
    return token_hash.isin(
        [F.xxhash64(F.lit(placeholder)) for placeholder in (NUMBER, NAME, UNIT)]
    )


def _build_token_windows(
    texts: DataFrame, ids: Sequence[str], max_size: int
) -> DataFrame:
    """Return sliding windows of ``size`` tokens with start offset ``at``. ``wordy`` means 3+ non-placeholder tokens."""
    start, size = F.col("at"), F.col("size")
    starts = F.sequence(F.lit(0), F.greatest(F.size("template") - size, F.lit(0)))
    n_placeholders = reduce(
        Column.__add__,
        (
            F.when(
                (size > i) & _is_placeholder(F.get("template", start + i)), 1
            ).otherwise(0)
            for i in range(max_size)
        ),
    )
    template = F.slice("template", start + 1, size)
    values = F.slice("values", start + 1, size)
    return (
        texts.withColumn("at", F.explode(starts))
        .filter(start + size <= F.size("template"))
        .select(
            *ids,
            start,
            size,
            (size - n_placeholders >= 3).alias("wordy"),
            template.alias("template"),
            values.alias("values"),
        )
    )


def _hash_windows(windows: DataFrame) -> DataFrame:
    """Explode each window into one ``window_hash`` row for its case-folded values and one for its template.

    Placeholder-heavy windows, such as number sequences, get no template hash because it would match too broadly.
    """
    values_hash = F.xxhash64("values")
    template_hash = F.xxhash64("template")
    hashes = F.when(F.col("wordy"), F.array(values_hash, template_hash)).otherwise(
        F.array(values_hash)
    )
    return windows.withColumn("window_hash", F.explode(hashes))


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build hashed windows for each distinct item, adding a lowercase variant so that lowercased copies also match."""
    unique_items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("id")
    )
    case_variants = unique_items.select(
        "id",
        F.xxhash64("text").alias("hash"),
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    templated = _with_template(case_variants).withColumn("n_tokens", F.size("template"))
    items = templated.filter(F.col("n_tokens") >= MIN_ITEM_TOKENS).withColumns(
        {
            "item": F.struct("id", "hash", "n_tokens"),
            "size": F.least("n_tokens", F.lit(window)),
        }
    )
    renames = {name: f"item_{name}" for name in ("at", "template", "values")}
    return (
        _hash_windows(_build_token_windows(items, ["item"], window))
        .withColumnsRenamed(renames)
        .distinct()
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prefilter document windows with a Bloom filter of the item windows to avoid shuffling most non-matches.

    Each hash sets four bits in one of ``FILTER_WORDS`` words, which bounds the broadcast regardless of benchmark size.
    """
    word_index = F.col("window_hash").bitwiseAND(FILTER_WORDS - 1).alias("word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(window_hash >> {start} & 63))"
            for start in (40, 46, 52, 58)
        )
    )
    bloom = item_windows.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    probed = doc_windows.select("*", word_index).join(F.broadcast(bloom), "word")
    return probed.filter(bitmask.bitwiseAND(F.bitwise_not("bits")) == 0).select(
        *doc_windows.columns
    )


def _extend_matches(
    matches: DataFrame, docs: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Append placeholder-heavy template matches that align with a ``wordy`` match, flagged as ``extension``.

    These are joined by document and position to avoid an all-pairs comparison of number sequences.
    """
    placeholder_windows = item_windows.filter(
        ~F.col("wordy") & (F.col("size") == window)
    )
    if placeholder_windows.isEmpty():
        return matches
    anchors = (
        matches.filter("wordy")
        .select(*DOC_KEY, "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    candidates = materialize(
        salted_join(materialize(anchors), placeholder_windows, ["item"])
    )
    if candidates.isEmpty():
        return matches
    texts = semi_join(
        select_with_doc_key(docs, text_or_empty().alias("text")),
        candidates.select(*DOC_KEY),
    ).distinct()
    doc_windows = _build_token_windows(
        _with_template(texts).withColumn("size", F.lit(window)), DOC_KEY, window
    ).drop("size", "wordy")
    expected = candidates.withColumns(
        {"at": F.col("item_at") + F.col("shift"), "template": F.col("item_template")}
    )
    extensions = expected.join(doc_windows, [*DOC_KEY, "at", "template"]).withColumn(
        "extension", F.lit(True)
    )
    return matches.union(extensions.select(*matches.columns))


def _alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matched item positions and placeholder bindings by document, item and alignment offset."""
    positions = F.sequence("item_at", F.col("item_at") + F.col("size") - 1)
    tokens = F.arrays_zip(
        F.col("item_template").alias("kind"),
        F.col("item_values").alias("old"),
        "values",
    )
    bindings = F.filter(tokens, lambda token: _is_placeholder(token["kind"]))

    def collect_union(array_col: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(array_col)))

    return matches.groupBy(
        *DOC_KEY, "item", (F.col("at") - F.col("item_at")).alias("shift")
    ).agg(
        collect_union(positions).alias("extended_places"),
        collect_union(F.when(~F.col("extension"), positions)).alias("places"),
        collect_union(F.when(F.col("values") == F.col("item_values"), positions)).alias(
            "verbatim_places"
        ),
        collect_union(bindings).alias("extended_bindings"),
        collect_union(F.when(~F.col("extension"), bindings)).alias("bindings"),
    )


def _has_consistent_bindings(bindings: Column) -> Column:
    """Check that each item value maps to exactly one document value and that distinct names stay distinct."""
    item_values = F.array_distinct(
        F.transform(bindings, lambda binding: F.struct(binding["kind"], binding["old"]))
    )
    names = F.filter(
        bindings, lambda binding: binding["kind"] == F.xxhash64(F.lit(NAME))
    )["values"]
    return (F.size(item_values) == F.size(bindings)) & (
        F.size(F.array_distinct(names)) == F.size(names)
    )
