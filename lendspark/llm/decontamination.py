"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

1. Tokenize every text both literally and as a template, and hash-join the token windows of both with the
   benchmark probes. Each hit yields a candidate *alignment*: the offset in the text where a pattern would start.
2. Re-read only the texts with a hit, and compare them with the full pattern at each alignment.
3. Filter template matches by how consistently their slots were replaced, then aggregate the remaining matches.

Hits and comparisons scale with the corpus size rather than corpus size times benchmark size, and texts without
a hit are never shuffled. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    rank,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from lendspark.llm.benchmark_index import (
    BenchmarkIndex,
    MatchSettings,
    pattern_id,
    token_positions,
    explode_token_windows,
)
from lendspark.llm.sieve import apply_bloom_filter
from lendspark.llm.tables import filter_by_doc_ids
from lendspark.llm.templates import NAME, NUMBER, UNIT, with_token_representations
from lendspark.llm.text import text_or_empty
from lendspark.operators.skew import GroupSizes, fits_broadcast
from lendspark.workspace import materialize_as_table

SENTENCE_END = r"[.!?:](?!\S)|[\n。！？：]"
# Penalty weights for identical slots that get different values. Numbers weigh least as they are often equal by chance.
CONFLICT_WEIGHTS = {NAME: 1.0, UNIT: 0.5, NUMBER: 0.25}


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Find the benchmark items (item_id, text) leaked by each document in ``docs_df`` (doc_id, text).

    Returns doc_id, item_id, n_items, matched_tokens, coverage of the item, first_token (1-based position in the
    document, null for a standalone phrase), and ``verbatim`` (ignoring case and punctuation). Items that match
    identically share one row, with the smallest ID in item_id and their count in n_items. Among items with the
    same template, only those with the highest coverage are returned, preferring verbatim matches.

    Texts and items are never truncated. Those without tokens, including null and empty ones, match nothing.
    Rows with the same doc_id, or a null one, are reported as one document, and duplicate items as one item.
    Extra columns are ignored, and the result is empty if either input is empty.
    """
    index = BenchmarkIndex.of(benchmark_df, settings)
    texts_df = docs_df.select(
        "doc_id",
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    candidates_df = _join_with_prefilter(
        texts_df,
        materialize_as_table(
            _find_candidate_alignments(texts_df, index.probes, settings)
        ),
        "text_hash",
    )
    passages_df = _extract_aligned_passages(
        with_token_representations(candidates_df, settings.common_words)
    )
    if not index.patterns.filter(size("wanted") < settings.min_phrase_tokens).isEmpty():
        passages_df = passages_df.unionByName(
            _extract_short_phrases(texts_df, settings), allowMissingColumns=True
        )
    leaks_df = _filter_by_coverage(
        _compare_passages(
            _join_with_prefilter(
                materialize_as_table(passages_df), index.patterns, "pattern"
            ),
            settings,
        ),
        settings,
    )
    family_window = Window.partitionBy("doc_id", "family").orderBy(
        desc("coverage"), desc("verbatim")
    )
    return (
        leaks_df.withColumn("rank", rank().over(family_window))
        .filter(col("rank") == 1)
        .drop("rank", "family")
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return contaminated, n_items, and the best match's item_id, coverage and verbatim for each row of ``docs_df``.

    The best match has the highest coverage, with ties broken by smallest ID. Rows with a null doc_id cannot be
    identified and are never flagged.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "verbatim")
    ).alias("best")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, settings)
        .groupBy("doc_id")
        .agg(F.sum("n_items").alias("n"), best_match)
    )
    return (
        docs_df.select("doc_id")
        .join(leaks_df, "doc_id", "left")
        .select(
            "doc_id",
            col("n").isNotNull().alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.verbatim",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``flag_contaminated`` does not flag, keeping all columns."""
    return filter_by_doc_ids(
        docs_df, find_leaks(docs_df, benchmark_df, settings), "left_anti"
    )


def _join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join on a hash key that few rows match. Broadcast ``lookup_df`` if small, else Bloom-filter ``df`` first."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key)
    prefiltered_df = materialize_as_table(apply_bloom_filter(df, lookup_df, join_key))
    return GroupSizes.measure(prefiltered_df, [join_key]).lookup(
        prefiltered_df, lookup_df, "inner"
    )


def _select_token_representation() -> Column:
    return when(col("is_template"), col("template")).otherwise(col("literal"))


def _find_candidate_alignments(
    texts_df: DataFrame, probes_df: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Collect the candidate alignments of each distinct text with a hit. Their number is bounded by the text length."""
    shapes_json = probes_df.agg(
        to_json(collect_set(struct("is_template", "width")))
    ).first()[0]
    exploded_shapes = inline(
        from_json(lit(shapes_json), "array<struct<is_template boolean, width int>>")
    )
    tokenized_df = with_token_representations(
        texts_df.drop("doc_id"), settings.common_words
    ).select("*", exploded_shapes)
    windows_df = explode_token_windows(
        tokenized_df.withColumn("tokens", _select_token_representation()), "tokens"
    )
    hits_df = _join_with_prefilter(
        windows_df.select("text_hash", "window", col("start").alias("found_at")),
        probes_df,
        "window",
    )
    alignment = struct(
        "is_template",
        (col("found_at") - col("start")).alias("shift"),
        "length",
        "pattern",
    )
    return hits_df.groupBy("text_hash").agg(collect_set(alignment).alias("alignments"))


def _extract_aligned_passages(candidates_df: DataFrame) -> DataFrame:
    """Extract the ``found`` tokens and their literal ``values`` per alignment. Out-of-range positions are null."""

    def slice_at_alignment(tokens: Column) -> Column:
        return transform(
            token_positions(col("shift"), col("length")),
            lambda position: get(tokens, position),
        )

    alignments_df = candidates_df.select(
        "doc_id", "literal", "template", inline("alignments")
    )
    passages_df = alignments_df.withColumns(
        {
            "found": slice_at_alignment(_select_token_representation()),
            "values": slice_at_alignment(col("literal")),
        }
    )
    pattern = coalesce("pattern", pattern_id(col("is_template"), col("found"))).alias(
        "pattern"
    )
    return passages_df.select("doc_id", pattern, "shift", "found", "values")


def _extract_short_phrases(texts_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Extract the sentences and lines shorter than ``min_phrase_tokens``, to match against the shortest items."""
    sentences_df = texts_df.select(
        "doc_id", explode(split("text", SENTENCE_END)).alias("text")
    )
    # The explode ensures tokenization is evaluated once; a plain filter would evaluate it again.
    phrases_df = with_token_representations(sentences_df).select(
        "doc_id", explode(array("literal")).alias("found")
    )
    short_phrases_df = phrases_df.filter(
        array_size("found") < settings.min_phrase_tokens
    )
    return short_phrases_df.withColumn("pattern", pattern_id(lit(False), col("found")))


def _compare_passages(passages_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Keep matching passages with consistent slots, adding the positions ``covered`` by windows equal to the pattern's."""
    width = least(size("wanted"), lit(settings.window))

    def window_matches(start: Column) -> Column:
        return F.slice("found", start + 1, width) == F.slice("wanted", start + 1, width)

    def fill_slot(slot: Column) -> Column:
        return slot.withField("value", get("values", slot["position"])).dropFields(
            "position"
        )

    match_starts = F.filter(sequence(lit(0), size("wanted") - width), window_matches)
    covered = array_distinct(
        flatten(transform(match_starts, lambda start: token_positions(start, width)))
    )
    filled_slots = transform(
        F.filter("slots", lambda slot: array_contains("covered", slot["position"])),
        fill_slot,
    )
    matches_df = passages_df.withColumn("covered", explode(array(covered))).filter(
        size("covered") > 0
    )
    matches_df = matches_df.withColumn("filled", explode(array(filled_slots)))
    return matches_df.filter(
        ~col("is_template")
        | (_slot_consistency_score(col("filled")) >= settings.min_consistency)
    )


def _slot_consistency_score(slots: Column) -> Column:
    """Return 1 minus the weighted sum of the conflict rates of each slot kind.

    Replacements conflict when they give identical slots different values, or different names the same value.
    """

    def conflict_rate(kind: str) -> Column:
        replacements = array_distinct(
            F.filter(slots, lambda slot: slot["kind"] == kind)
        )
        fields = ("label", "value") if kind == NAME else ("label",)
        num_conflicts = sum(
            size(replacements) - size(array_distinct(replacements[field]))
            for field in fields
        )
        return num_conflicts / greatest(size(replacements), lit(1))

    return 1 - sum(
        weight * conflict_rate(kind) for kind, weight in CONFLICT_WEIGHTS.items()
    )


def _filter_by_coverage(matches_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Union the covered positions per document and pattern, and keep the pairs that meet the coverage thresholds."""

    def count_distinct_positions(positions: Column) -> Column:
        return size(array_distinct(flatten(collect_set(positions))))

    def meets_threshold(count: Column, total: Column) -> Column:
        thresholds = lit(settings.min_tokens), total * settings.min_coverage
        return count >= when(
            is_template, least(greatest(*thresholds), total)
        ).otherwise(least(*thresholds))

    is_template, matched_tokens, length, own_tokens = map(
        col, ("is_template", "matched_tokens", "length", "own_tokens")
    )
    size_cols = size("wanted").alias("length"), size("own").alias("own_tokens")
    totals_df = matches_df.groupBy(
        "doc_id", "pattern", "is_template", "family", "item_id", "n_items", *size_cols
    ).agg(
        count_distinct_positions(col("covered")).alias("matched_tokens"),
        count_distinct_positions(array_intersect("covered", "own")).alias(
            "matched_own"
        ),
        count_distinct_positions(array_intersect("covered", "slots.position")).alias(
            "matched_slots"
        ),
        F.min(col("shift") + array_min("covered") + 1).alias("first_token"),
    )
    leaks_df = totals_df.filter(
        meets_threshold(col("matched_own"), own_tokens)
        & (col("matched_own") >= least(own_tokens, lit(settings.window)))
        & ((own_tokens >= settings.window) | meets_threshold(matched_tokens, length))
        & (
            ~is_template
            | (matched_tokens - col("matched_slots") >= settings.min_fixed_tokens)
        )
    )
    coverage = (matched_tokens / length).alias("coverage")
    verbatim = (~is_template).alias("verbatim")
    return leaks_df.select(
        "doc_id",
        "item_id",
        "n_items",
        matched_tokens,
        coverage,
        "first_token",
        verbatim,
        "family",
    )
