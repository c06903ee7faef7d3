"""Test that the lookup table is balanced and stable, and that every row is written to exactly one shard."""

import hashlib
from collections import Counter
from itertools import cycle, islice

import pytest

from lendspark.llm.queries import document_shards
from lendspark.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.support import assert_no_python_udfs, corpus, generate_text, stored


def reference_slot_table(shards, num_slots):
    """Build the lookup table from each shard's full preference list, removing assigned slots from every list."""
    preferences, shard_by_slot = {}, {}
    for shard in shards:
        digest = hashlib.sha256(b"%d" % shard).hexdigest()
        offset, skip = int(digest[:16], 16), 1 + int(digest[16:32], 16) % (
            num_slots - 1
        )
        preferences[shard] = [
            (offset + rank * skip) % num_slots for rank in range(num_slots)
        ]
        assert sorted(preferences[shard]) == list(range(num_slots))
    for shard in islice(cycle(sorted(shards)), num_slots):
        assigned_slot = preferences[shard][0]
        shard_by_slot[assigned_slot] = shard
        for preferred_slots in preferences.values():
            preferred_slots.remove(assigned_slot)
    return [shard_by_slot[slot] for slot in range(num_slots)]


@pytest.mark.parametrize(
    "shards, slots", [([0], 2), ([8, -3, 5], 307), (range(7), 7), (range(64), 1009)]
)
def test_lookup_table_matches_reference(shards, slots):
    assert build_lookup_table(shards, slots) == reference_slot_table(shards, slots)


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(range(10), 1009))
    assert set(slot_counts) == set(range(10)) and set(slot_counts.values()) == {
        100,
        101,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("shards, slots", [(range(3), 1000), ([], 101), (range(8), 7)])
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs = corpus(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (None, None),
            (None, ""),
            (-5, generate_text(0, 50_000)),
            (2**63 - 1, "z"),
        ],
    )
    assigned_df = assign_shards(docs, [3, 5, 8], slots=307)
    assert_no_python_udfs(assigned_df)
    written_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert written_df.columns == [*docs.columns, "shard_"]
    assert Counter(row[:-1] for row in written_df.collect()) == Counter(
        map(tuple, docs.collect())
    )
    assignments = written_df.selectExpr(
        "pmod(xxhash64(doc_id), 307)", "shard_"
    ).collect()
    assert all(
        shard == reference_slot_table([3, 5, 8], 307)[slot]
        for slot, shard in assignments
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(corpus(spark, []), [0], slots=2), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_query_assigns_every_document_to_a_shard(spark, small_data):
    rows = document_shards(spark, small_data).collect()
    expected = [
        (row["doc_id"], len(row["text"].encode()))
        for row in stored(small_data, "documents")
    ]
    assert sorted((row.doc_id, row.n_bytes) for row in rows) == sorted(expected)
