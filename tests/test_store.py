"""Tests that writes are atomic and that upserts are idempotent, order-independent and resumable."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from lendspark.operators.versions import deduplicate_latest
from lendspark.plans.market import bar_validation, daily_bars_upsert
from lendspark.plans.market_sql import DAILY_BARS_UPSERT
from lendspark.sources import keyed_table
from lendspark.sources import store as store_module
from lendspark.sources.keyed_table import KeyedTable
from lendspark.sources.store import Store
from lendspark.workspace import get_shared_dir
from tests.support import (
    Stopped,
    assert_matches_sql,
    deliver,
    fetch_sql_rows,
    crash_at_commit,
    read_table_rows,
)


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.write("first", spark.range(1))
    with pytest.raises(Stopped), store.transaction():
        store.write("first", spark.range(2))
        store.write("second", spark.range(3))
        assert Store(spark, str(tmp_path)).read("first").count() == 1
        raise Stopped
    for reader in (store, Store(spark, str(tmp_path))):
        assert list(reader) == ["first"]
        assert reader.read("first").count() == 1
    with pytest.raises(FileNotFoundError, match="second"):
        store.read("second")


def test_store_deletes_only_its_own_superseded_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "KEPT_COMMITS", 2)
    (tmp_path / "notes.txt").write_text("someone else's file")
    with Store(spark, str(tmp_path)).transaction() as previous_store:
        previous_store.write("numbers", spark.range(1))
    store = Store(spark, str(tmp_path))
    for num_rows in range(2, 7):
        with store.transaction():
            store.write("numbers", spark.range(num_rows))
    retained_row_counts = sorted(
        spark.read.parquet(str(path)).count()
        for path in (tmp_path / "numbers").iterdir()
    )
    assert retained_row_counts == [1, 5, 6]
    assert (tmp_path / "notes.txt").exists()


def test_upsert_keeps_latest_version_and_compacts_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    table = KeyedTable(
        store,
        "rows",
        col("id") % 2,
        lambda df: deduplicate_latest(df, ["id"], "version"),
    )
    for num_keys, version in [(4, 1), (2, 5), (3, 2), (2, 5), (1, 3), (5, 0)]:
        with store.transaction():
            table.upsert(spark.range(num_keys).withColumn("version", lit(version)))
    assert dict(table.read().collect()) == {0: 5, 1: 5, 2: 2, 3: 1, 4: 0}
    assert dict(table.read(["1"]).collect()) == {1: 5, 3: 1}
    assert max(map(len, store.folders("rows").values())) <= 3


def test_bar_upsert_resumes_after_crash_and_handles_out_of_order_loads(
    spark, small_data, tmp_path
):
    bars = sorted(
        read_table_rows(small_data, "daily_bars"), key=lambda row: row["fetched_at"]
    )
    data_dir = deliver(tmp_path, "daily_bars", bars[1200:])
    output_dir = str(tmp_path / "out")
    with crash_at_commit(2), pytest.raises(Stopped):
        daily_bars_upsert(spark, data_dir, output_dir)
    store_after_crash = Store(spark, output_dir)
    assert len(store_after_crash.notes["applied_loads"]) == 1
    assert store_after_crash.read("bars").count() > 0

    assert_matches_sql(
        daily_bars_upsert(spark, data_dir, output_dir), data_dir, DAILY_BARS_UPSERT
    )
    deliver(tmp_path, "daily_bars", bars[:1500])
    assert_matches_sql(
        daily_bars_upsert(spark, data_dir, output_dir), small_data, DAILY_BARS_UPSERT
    )
    assert_matches_sql(
        Store(spark, output_dir).read("bars"), small_data, DAILY_BARS_UPSERT
    )


def test_every_current_bar_is_either_clean_or_quarantined(
    spark, awkward_data, tmp_path
):
    quarantined_keys = {
        (row.ticker, row.bar_date)
        for row in bar_validation(spark, awkward_data, str(tmp_path)).collect()
    }
    clean_keys = [
        (row.ticker, row.bar_date)
        for row in Store(spark, str(tmp_path)).read("clean_bars").collect()
    ]
    current_keys = [
        (row["ticker"], row["bar_date"])
        for row in fetch_sql_rows(awkward_data, DAILY_BARS_UPSERT)
    ]
    assert sorted([*quarantined_keys, *clean_keys]) == sorted(current_keys)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
