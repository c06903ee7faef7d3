"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendspark.llm import jaccard_join, prefix_tree
from lendspark.llm.components import connected_components
from lendspark.llm.count_exchange import KeyCounts, Exchange
from lendspark.llm.jaccard_join import (
    JaccardJoin,
    JoinSettings,
    deduplicate_by_similarity,
)
from lendspark.llm.prefix_tree import join_sets
from lendspark.llm.queries import near_duplicates
from lendspark.llm.queries_sql import NEAR_DUPLICATES
from lendspark.llm.shingles import compute_shingle_sets
from lendspark.llm.tiles import build_candidate_pair_mask
from lendspark.workspace import spread
from tests.llm.support import assert_equals_sql, corpus, generate_text, split_words

TEXT_FRAGMENTS = ["a", "A", "É", "\0", " ", "\n", "b" * 7, "c" * 33]


def reference_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(sets, threshold):
    pairs = combinations(sorted(sets.items()), 2)
    return {
        (high, low)
        for (low, a), (high, b) in pairs
        if a and len(a & b) >= threshold * len(a | b)
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_chains():
    """Generate clusters in which each text is a small edit of an earlier one, so similar pairs form chains."""
    rng, texts = random.Random(5), []
    for cluster_id, size in enumerate([70, 25, 6, 2, 1]):
        members = [
            f"{generate_text('shared passage', 25)} {generate_text(cluster_id, 45)}".split()
        ]
        while len(members) < size:
            words = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + 1] = rng.choice(
                    [[], ["new"], [f"w{rng.random()}"]]
                )
            members.append(words)
        texts += map(" ".join, members)
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "Été",
        "été",
        *["copied " + generate_text(9, 30)] * 40,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=2))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    ]
    reference = [reference_shingles(text, 3) for text in texts]
    assert [len(left & right) for left in hashed for right in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
    st.sampled_from([1, 23]),
    st.sampled_from([50, prefix_tree.STEP_CELLS]),
)
def test_prefix_tree_finds_all_edges_or_a_spanning_forest(
    sets, tenths, repeat, step_cells
):
    threshold = Fraction(tenths, 10)
    nodes = np.arange(len(sets))
    tokens = [
        np.flatnonzero(np.isin(range(10), list(elements)).repeat(repeat))
        for elements in sets
    ]

    def find_edges(groups):
        with patch.object(prefix_tree, "STEP_CELLS", step_cells):
            return list(
                join_sets(
                    tokens,
                    np.array(list(map(len, tokens))),
                    nodes[:, None] > nodes,
                    threshold,
                    groups,
                )
            )

    expected = reference_similar_pairs(dict(enumerate(sets)), threshold)
    assert sorted(find_edges(None)) == sorted(
        (a, b, repeat * len(sets[a] & sets[b])) for a, b in expected
    )
    spanning_edges = {edge[:2] for edge in find_edges(nodes)}
    assert spanning_edges <= expected and reference_connected_components(
        nodes, spanning_edges
    ) == reference_connected_components(nodes, expected)
    assert len(spanning_edges) < len(sets)


@pytest.mark.parametrize(
    ("nodes", "fan_out", "hops"), [(5, 8, 1), (60, 4, 3), (300, 20, 2)]
)
def test_exchange_routes_counts_with_rows_linear_in_node_count(nodes, fan_out, hops):
    exchange = Exchange.among(nodes, fan_out)
    node_ids = np.arange(exchange.nodes)
    counts_by_node = {
        node: KeyCounts(node_ids, node_ids + 1_000 * node, node_ids + 1)
        for node in node_ids
    }
    for hop in range(exchange.hops):
        messages = pa.concat_tables(
            exchange.pack(node, entries, hop)
            for node, entries in counts_by_node.items()
        ).combine_chunks()
        assert len(messages) <= fan_out * exchange.nodes
        counts_by_node = {
            node: exchange.unpack(messages.filter(messages["node"].to_numpy() == node))
            for node in node_ids
        }
    assert exchange.hops == hops and exchange.nodes >= nodes
    for node, entries in counts_by_node.items():
        assert sorted(zip(*entries)) == [
            (sender, node + 1_000 * sender, node + 1) for sender in node_ids
        ]


@pytest.mark.parametrize(
    ("choices", "every"),
    [("xy", 20), ("vwxyz", 40)],
    ids=["nested cells", "overlapping cells"],
)
def test_templated_documents_match_reference_without_duplicate_comparisons(
    spark, choices, every
):
    rng = random.Random(2)
    template = generate_text(2, 200).split()

    def fill_template():
        return " ".join(
            word + rng.choice(choices) * (position % every == 5)
            for position, word in enumerate(template)
        )

    texts = {doc_id: fill_template() for doc_id in range(150)}
    captured_dfs = []
    with patch.object(
        jaccard_join,
        "spread",
        lambda rows, key: captured_dfs.append(rows) or spread(rows, key),
    ):
        actual = (
            JaccardJoin.of(
                corpus(spark, texts.items()), JoinSettings(4, 0.95, tile_sets=16)
            )
            .components()
            .collect()
        )
    sets = {doc_id: reference_shingles(text, 4) for doc_id, text in texts.items()}
    expected = reference_connected_components(
        sets, reference_similar_pairs(sets, Fraction(95, 100))
    )
    assert {row.doc_id: row.component_id for row in actual} == expected and 10 < len(
        set(expected.values())
    ) < 140
    comparison_counts = Counter()
    for assignments in (df.toArrow() for df in captured_dfs):
        tile_keys = np.array([str(tile) for tile in assignments["tile"].to_pylist()])
        for tile in (
            assignments.filter(tile_keys == tile_key) for tile_key in set(tile_keys)
        ):
            comparison_counts.update(
                map(
                    frozenset,
                    tile["doc_id"].to_numpy()[
                        np.argwhere(build_candidate_pair_mask(tile))
                    ],
                )
            )
    assert len(captured_dfs) == 2 and set(comparison_counts.values()) == {1}


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 1_500)
    edges = [
        *zip(nodes[:500], nodes[1:501]),
        *((nodes[600], node) for node in nodes[600:1000]),
    ]
    edges += [tuple(rng.sample(nodes[1000:], 2)) for _ in range(250)] * 2
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "doc_id long, other_id long")
    )
    expected = reference_connected_components(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("tile_sets", "fan_out"),
    [(512, 4096), (3, 3)],
    ids=["whole cells", "tiles and two hops"],
)
def test_components_and_pairs_match_brute_force(spark, tile_sets, fan_out):
    texts = make_near_duplicate_chains()
    sets = {doc_id: reference_shingles(text, 4) for doc_id, text in texts.items()}
    edges = reference_similar_pairs(sets, Fraction(85, 100))
    join = JaccardJoin.of(
        corpus(spark, texts.items()),
        JoinSettings(4, 0.85, tile_sets=tile_sets, fan_out=fan_out),
    )
    components = reference_connected_components(sets, edges)
    assert sorted(join.components().collect()) == sorted(
        (key, len(sets[key]), components[key]) for key in sets
    )
    canonical_ids = reference_connected_components(
        sets, reference_similar_pairs(sets, 1)
    )
    assert sorted(join.copies().collect()) == sorted(
        pair for pair in canonical_ids.items() if pair[0] != pair[1]
    )
    canonical_edges = [
        edge
        for edge in edges
        if all(canonical_ids[doc_id] == doc_id for doc_id in edge)
    ]
    assert sorted(row[:2] for row in join.pairs().collect()) == sorted(canonical_edges)


def test_deduplication_handles_edge_cases(spark):
    long_text = generate_text(1, 50_000)
    words = generate_text(2, 24).split()
    retained_rows = [
        (1, long_text),
        (3, "twice"),
        (None, "twice"),
        (None, None),
        (4, None),
        (5, ""),
        (6, " ".join(words)),
    ]
    # Document 7 has 16 of the 20 shingles of document 6, so its similarity is exactly at the threshold.
    dropped_rows = [
        (2, f"{long_text} more"),
        (3, "twice"),
        (3, "with another text"),
        (7, " ".join(words[:20])),
    ]
    docs = corpus(spark, retained_rows + dropped_rows)
    result_df = deduplicate_by_similarity(docs)
    assert result_df.dtypes == docs.dtypes
    assert Counter(result_df.collect()) == Counter(docs.collect()[: len(retained_rows)])


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_by_similarity(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_equals_sql(
        near_duplicates(spark, medium_data), medium_data, "documents", NEAR_DUPLICATES
    )
