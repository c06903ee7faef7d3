"""Index a benchmark as *patterns* and the token windows (n-grams) used to probe a corpus for them.

Items with the same literal tokens share a pattern, as do items with the same template. A window that
occurs in only a few items maps directly to its patterns. A frequent window, such as part of an
instruction, maps to none: it neither starts a match nor counts as evidence on its own. A pattern that
contains only frequent windows is matched in full instead. This limits the join fan-out of each corpus
window, no matter how similar the items are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lendspark.functions.numeric import inclusive_range
from lendspark.llm.tables import broadcast_or_salted_join
from lendspark.llm.templates import (
    COMMON_WORDS,
    NAME,
    PLACEHOLDERS,
    with_token_representations,
)
from lendspark.llm.text import text_or_empty
from lendspark.workspace import materialize_as_table


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for detecting benchmark leaks.

    Windows are ``window`` tokens long; a shorter item forms a single window. A verbatim match must cover
    ``min_tokens`` tokens or ``min_coverage`` of the item. A match with changed slots must meet both thresholds
    or cover the whole item. It also needs ``min_fixed_tokens`` non-slot tokens and a slot consistency of at
    least ``min_consistency``.

    A window that occurs more than ``max_sharing`` times across items is shared. Tokens outside all shared windows
    are item-specific. A match must meet the same thresholds on those tokens alone, and cover at least ``window``
    of them or all of them.

    An item shorter than ``min_phrase_tokens`` tokens can appear in ordinary text by chance, so it only matches
    as a complete sentence or line. ``common_words`` are never treated as names.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_fixed_tokens: int = 5
    min_consistency: float = 0.78
    max_sharing: int = 5
    min_phrase_tokens: int = 3
    common_words: tuple[str, ...] = COMMON_WORDS


@dataclass(frozen=True)
class BenchmarkIndex:
    """The materialized pattern and probe tables for a benchmark.

    ``patterns`` contains pattern, is_template, family (the template's pattern id), the smallest item_id, n_items,
    ``wanted`` (the tokens to match), ``own`` (the positions of item-specific tokens) and ``slots``.
    ``probes`` contains window, is_template, width, start (the window's offset in the pattern), length (of the
    pattern) and pattern, which is null if the pattern must be matched in full.
    """

    patterns: DataFrame
    probes: DataFrame

    @classmethod
    def of(cls, benchmark_df: DataFrame, settings: MatchSettings) -> BenchmarkIndex:
        """Build the index from ``benchmark_df`` (item_id, text)."""
        tokenized_df = with_token_representations(
            benchmark_df.select("item_id", text_or_empty().alias("text")),
            settings.common_words,
        )
        items_df = materialize_as_table(tokenized_df.distinct()).filter(
            col("literal").isNotNull()
        )
        items_df = items_df.withColumn("family", pattern_id(lit(True), col("template")))
        patterns_df = materialize_as_table(_build_patterns(items_df, settings))
        windows_df = _count_window_frequencies(patterns_df, settings)

        is_shared = col("sharing") > settings.max_sharing
        is_anchor = ~is_shared & col("is_telling")
        probe = struct("window", "start", "width")
        window_summary_df = windows_df.groupBy("pattern").agg(
            flatten(
                collect_list(
                    when(is_shared, token_positions(col("start"), col("width")))
                )
            ).alias("shared"),
            collect_list(when(is_anchor, probe)).alias("anchors"),
            min_by(probe, struct("sharing", "start")).alias("rarest"),
        )
        unshared_positions = array_except(
            token_positions(lit(0), size("wanted")), "shared"
        )
        enriched_df = (
            patterns_df.join(window_summary_df, "pattern")
            .join(_build_template_slots(items_df), "pattern", "left")
            .withColumn("own", unshared_positions)
        )
        enriched_df = materialize_as_table(enriched_df.drop("shared"))

        is_anchored = (size("anchors") > 0) & (size("own") > 0)
        probes_df = enriched_df.filter(
            size("wanted") >= settings.min_phrase_tokens
        ).select(
            inline(when(is_anchored, col("anchors")).otherwise(array("rarest"))),
            "is_template",
            size("wanted").alias("length"),
            when(is_anchored, col("pattern")).alias("pattern"),
        )
        return cls(
            enriched_df.drop("anchors", "rarest", "readings"),
            materialize_as_table(probes_df.distinct()),
        )


def pattern_id(is_template: Column, tokens: Column) -> Column:
    """Return the hash that identifies a pattern."""
    return xxhash64(is_template, size(tokens), tokens)


def explode_token_windows(df: DataFrame, tokens_col: str) -> DataFrame:
    """Explode ``df`` (is_template, width) to one row per window, with a 0-based ``start`` and a ``window`` hash."""
    hashed_df = df.withColumn(
        "hashes", transform(tokens_col, lambda token: xxhash64(token))
    )
    exploded_df = hashed_df.withColumn(
        "start", explode(inclusive_range(lit(0), size("hashes") - col("width")))
    )
    window_hash = xxhash64("is_template", F.slice("hashes", col("start") + 1, "width"))
    return exploded_df.withColumn("window", window_hash).drop("hashes")


def token_positions(start: Column, length: Column) -> Column:
    """Return ``length`` consecutive positions beginning at ``start``. ``length`` must be at least 1."""
    return sequence(start, start + length - 1)


def _count_fixed_tokens(tokens: Column) -> Column:
    return size(F.filter(tokens, lambda token: ~token.isin(*PLACEHOLDERS)))


def _build_patterns(items_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Group items into literal and template patterns.

    A leading name slot could be any word that starts a sentence, so such a template needs one extra fixed token.
    """
    template = col("template")
    is_template = col("is_template")
    num_fixed_tokens = _count_fixed_tokens(template)
    is_valid_template = (num_fixed_tokens < size(template)) & (
        num_fixed_tokens - (template[0] == NAME).cast("int")
        >= settings.min_fixed_tokens
    )
    variants_df = items_df.withColumn(
        "is_template", explode(lit([False, True]))
    ).filter(~is_template | is_valid_template)
    patterns_df = variants_df.groupBy(
        is_template,
        when(is_template, template).otherwise(col("literal")).alias("wanted"),
    ).agg(
        F.min("family").alias("family"),
        F.min("item_id").alias("item_id"),
        count_distinct(struct("item_id")).alias("n_items"),
        count_distinct(xxhash64("literal")).alias("readings"),
    )
    return patterns_df.withColumn("pattern", pattern_id(is_template, col("wanted")))


def _count_window_frequencies(
    patterns_df: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return all pattern windows with their frequency across distinct items.

    Windows that consist mostly of slots are flagged as uninformative (``is_telling`` is false).
    """
    windows_df = explode_token_windows(
        patterns_df.withColumn("width", least(size("wanted"), lit(settings.window))),
        "wanted",
    )
    is_informative = 2 * _count_fixed_tokens(
        F.slice("wanted", col("start") + 1, "width")
    ) >= col("width")
    counts_df = materialize_as_table(
        windows_df.groupBy("window").agg(F.sum("readings").alias("sharing"))
    )
    occurrences_df = windows_df.select(
        "pattern", "window", "start", "width", is_informative.alias("is_telling")
    )
    return broadcast_or_salted_join(occurrences_df, counts_df, ["window"])


def _build_template_slots(items_df: DataFrame) -> DataFrame:
    """Collect each template's slots (position, kind, label). Two slots share a label if they are equal in all items."""
    tokens_df = items_df.select("family", "literal", "template").distinct()
    slots_df = tokens_df.select(
        "family", "literal", posexplode("template").alias("position", "kind")
    )
    label = bit_xor(xxhash64("literal", "kind", col("literal")[col("position")])).alias(
        "label"
    )
    labelled_df = (
        slots_df.filter(col("kind").isin(*PLACEHOLDERS))
        .groupBy("family", "position", "kind")
        .agg(label)
    )
    all_slots = collect_list(struct("position", "kind", "label")).alias("slots")
    return labelled_df.groupBy(col("family").alias("pattern")).agg(all_slots)
