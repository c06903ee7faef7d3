"""Tests for the rate models: held-out accuracy, lossless persistence, and no leakage from the test split.

One test fits the default model. The others cover the surrounding pipeline, so they train only a few trees for speed.
"""

import math
from collections import defaultdict
from itertools import permutations
from statistics import fmean, pvariance

import pytest
from pyspark.ml.feature import SQLTransformer

from lendspark.operators.explain import (
    compute_permutation_importance,
    compute_shapley_contributions,
)
from lendspark.operators.features import FEATURES, part
from lendspark.operators.model import TreeSettings, fit
from lendspark.plans import desk, features, models, steps
from lendspark.plans.features_sql import (
    LATEST_FEATURE_SNAPSHOT,
    NEXT_DAY_TRAINING_SET,
    POSITIONAL_SPLIT,
)
from lendspark.plans.inputs_sql import LATEST_LIQUIDITY
from lendspark.plans.training import ModelSpec
from lendspark.sources.models import load_model
from lendspark.sources.store import Store
from tests.support import (
    assert_matches_sql,
    day,
    deliver,
    append_daily_bars,
    make_timestamp,
    fetch_sql_rows,
    read_table_rows,
)

FAST_TREE_SETTINGS = TreeSettings(trees=6, learning_rate=0.5)


def rmse(rows, label_col, forecast):
    return math.sqrt(
        fmean(
            (
                row[label_col]
                - (row[forecast] if isinstance(forecast, str) else forecast)
            )
            ** 2
            for row in rows
        )
    )


def test_default_model_halves_mean_baseline_rmse(spark, medium_data, tmp_path):
    held_out_df = models.train_rate_model(spark, medium_data, model_dir=str(tmp_path))
    rows = held_out_df.collect()
    store = Store(spark, str(tmp_path))
    model = load_model(store)
    test_keys_sql = (
        f"SELECT ticker, rate_date FROM ({POSITIONAL_SPLIT}) WHERE split = 'test'"
    )
    assert_matches_sql(
        held_out_df.select("ticker", "rate_date"), medium_data, test_keys_sql
    )
    assert model.pipeline.stages[-1].getNumTrees == 300

    test_rmse = rmse(rows, "borrow_rate", "predicted_rate")
    metrics = {
        "rmse": test_rmse,
        "r2": 1 - test_rmse**2 / pvariance([row.borrow_rate for row in rows]),
    }
    assert test_rmse <= rmse(rows, "borrow_rate", model.train_means["borrow_rate"]) / 2
    assert {"rmse": rows[0].rmse, "r2": rows[0].r2} == pytest.approx(metrics)
    assert store.notes["reports"]["held_out_accuracy"] == pytest.approx(metrics)

    ranked_df = models.feature_importance(
        spark, medium_data, model_dir=str(tmp_path)
    ).orderBy("importance_rank")
    importances = ranked_df.collect()
    assert {row.feature_name for row in importances[:2]} == {"rate_lag5", "momentum"}
    assert [(row.test_rows, row.base_rmse) for row in importances] == [
        (len(rows), pytest.approx(test_rmse))
    ] * 5


def test_model_is_independent_of_held_out_rows_and_row_order(
    spark, small_data, tmp_path
):
    held_out_keys = {
        (row["ticker"], row["rate_date"])
        for row in fetch_sql_rows(small_data, POSITIONAL_SPLIT)
        if row["split"] == "test"
    }
    records = read_table_rows(small_data, "rate_history")[::-1]
    for record in records:
        if (record["ticker"], record["rate_date"]) in held_out_keys and record[
            "borrow_rate"
        ] is not None:
            record["borrow_rate"] += 1
    features_df = features.rate_features(spark, small_data)
    predictions = []
    for data_dir in (small_data, deliver(tmp_path, "rate_history", records)):
        models.train_rate_model(
            spark,
            data_dir,
            model_dir=str(tmp_path / "model"),
            settings=FAST_TREE_SETTINGS,
        )
        predictions.append(
            sorted(
                load_model(Store(spark, str(tmp_path / "model")))
                .transform(features_df)
                .collect()
            )
        )
    assert Store(spark, str(tmp_path / "model")).revision == 2
    assert predictions[0] == predictions[1]


def test_bin_edges_are_exact_quantiles_of_all_rows(spark):
    row_count = 120_001
    settings = TreeSettings(trees=1, bins=8)
    df = spark.range(1, row_count + 1).selectExpr(
        *(f"double(id) AS {name}" for name in (*FEATURES, "label"))
    )
    ranks = [
        math.ceil(row_count * (1 - math.cos(math.pi * edge / 8)) / 2)
        for edge in range(1, 8)
    ]
    assert (
        fit(df, "label", settings).pipeline.stages[0].getSplitsArray()
        == [[-math.inf, *ranks, math.inf]] * 5
    )


def test_run_without_training_data_removes_stale_model(spark, small_data, tmp_path):
    output_dir = str(tmp_path / "out")
    settings = TreeSettings(trees=1)
    assert (
        desk.bars_to_allocations(
            spark, small_data, output_dir, settings=settings
        ).count()
        > 0
    )
    with pytest.raises(ValueError, match="predicts borrow_rate .*, not next_rate"):
        desk.model_allocation_backtest(spark, small_data, model_dir=output_dir)
    short_history_dir = append_daily_bars(
        tmp_path, [("A", offset, 1.1**offset, 10**7) for offset in range(20)]
    )
    assert (
        desk.bars_to_allocations(
            spark, short_history_dir, output_dir, settings=settings
        ).collect()
        == []
    )
    assert load_model(Store(spark, output_dir)) is None


def test_save_and_load_preserves_predictions(spark, awkward_data, tmp_path):
    model_kwargs = {"model_dir": str(tmp_path), "settings": FAST_TREE_SETTINGS}
    scored_df = models.score_rate_history(spark, awkward_data, **model_kwargs)
    splits_sql = f"SELECT ticker, rate_date, split FROM ({POSITIONAL_SPLIT})"
    assert_matches_sql(
        scored_df.select("ticker", "rate_date", "split"), awkward_data, splits_sql
    )
    for rows in (
        scored_df.collect(),
        steps.model_roundtrip(spark, awkward_data, **model_kwargs).collect(),
    ):
        assert rows
        assert all(
            math.isfinite(row.predicted_rate)
            and row.predicted_rate == row.reloaded_rate
            for row in rows
        )


def test_predict_latest_trains_only_if_no_model_exists(spark, awkward_data, tmp_path):
    first_df, second_df = (
        models.predict_latest(
            spark, awkward_data, model_dir=str(tmp_path), settings=FAST_TREE_SETTINGS
        )
        for _ in range(2)
    )
    ranked_rows = sorted(
        first_df.collect(), key=lambda row: (-row.predicted_rate, row.ticker)
    )
    assert Store(spark, str(tmp_path)).revision == 1
    assert second_df.orderBy("rate_rank").collect() == ranked_rows
    assert [row.rate_rank for row in ranked_rows] == list(
        range(1, len(ranked_rows) + 1)
    )
    expected_sql = f"""
        SELECT ticker, rate_date, borrow_rate, last_close, avg_daily_volume
        FROM ({LATEST_FEATURE_SNAPSHOT}) LEFT JOIN ({LATEST_LIQUIDITY}) USING (ticker)
    """
    assert_matches_sql(
        first_df.drop("predicted_rate", "rate_rank"), awkward_data, expected_sql
    )


def test_default_model_dir_depends_on_data_label_and_settings(spark, tmp_path):
    data_dir = deliver(tmp_path, "rate_history", [("A", day(0), 0.1, make_timestamp())])
    model_dir = ModelSpec(spark, data_dir).folder
    assert ModelSpec(spark, data_dir).folder == model_dir
    assert ModelSpec(spark, data_dir, settings=FAST_TREE_SETTINGS).folder != model_dir
    assert ModelSpec(spark, data_dir, label="next_rate").folder != model_dir
    deliver(data_dir, "rate_history", [("A", day(1), 0.1, make_timestamp())])
    assert ModelSpec(spark, data_dir).folder != model_dir


def test_next_day_model_beats_mean_baseline_on_later_dates(
    spark, medium_data, tmp_path
):
    labelled_rows = fetch_sql_rows(medium_data, NEXT_DAY_TRAINING_SET)
    train_mean = fmean(
        row["next_rate"] for row in labelled_rows if row["split"] == "train"
    )
    rows = models.next_day_rate_model(
        spark, medium_data, model_dir=str(tmp_path), settings=FAST_TREE_SETTINGS
    ).collect()
    expected_rmses = [
        rmse(rows, "next_rate", forecast)
        for forecast in ("predicted_rate", "borrow_rate", train_mean)
    ]
    assert len(rows) == sum(row["split"] == "test" for row in labelled_rows)
    assert [rows[0].model_rmse, rows[0].naive_rmse, rows[0].mean_rmse] == pytest.approx(
        expected_rmses
    )
    assert rows[0].model_rmse <= 0.9 * rows[0].mean_rmse
    assert load_model(Store(spark, str(tmp_path))).label == "next_rate"


def test_walk_forward_folds_train_only_on_earlier_labels(spark, medium_data, tmp_path):
    labelled_rows = fetch_sql_rows(medium_data, NEXT_DAY_TRAINING_SET)
    dates = sorted({row["rate_date"] for row in labelled_rows})
    fold_by_date = {date: 4 * index // len(dates) for index, date in enumerate(dates)}
    forecasts = models.walk_forward_validation(
        spark, medium_data, str(tmp_path), settings=FAST_TREE_SETTINGS
    ).collect()
    reports = Store(spark, str(tmp_path)).notes["reports"]["fold_accuracy"]
    assert len(forecasts) == sum(
        fold_by_date[row["rate_date"]] > 0 for row in labelled_rows
    )
    for fold, report in zip((1, 2, 3), reports, strict=True):
        rows = [row for row in forecasts if row.fold == fold]
        first_date = min(date for date in dates if fold_by_date[date] == fold)
        train_labels = [
            row["next_rate"] for row in labelled_rows if row["next_date"] < first_date
        ]
        assert {fold_by_date[row.rate_date] for row in rows} == {fold}
        assert (rows[0].train_rows, rows[0].train_mean) == (
            len(train_labels),
            pytest.approx(fmean(train_labels)),
        )
        assert report["rmse"] == pytest.approx(
            rmse(rows, "next_rate", "predicted_rate")
        )
        assert report["rmse"] < rmse(rows, "next_rate", "train_mean")


def test_grid_search_matches_standalone_fits_and_saves_best_model(
    spark, small_data, tmp_path
):
    grid = models.rate_model_tuning(
        spark, small_data, str(tmp_path), settings=FAST_TREE_SETTINGS
    ).collect()
    trials = {(row.max_depth, row.trees): row for row in grid}
    (best_trial,) = (row for row in grid if row.is_best)
    assert set(trials) == {
        (depth, num_trees) for depth in (2, 3, 5) for num_trees in (1, 2, 6)
    }
    assert best_trial == min(
        grid, key=lambda row: (row.test_rmse, row.trees, row.max_depth)
    )
    assert all(
        trials[depth, 1].train_rmse
        >= trials[depth, 2].train_rmse
        >= trials[depth, 6].train_rmse
        for depth in (2, 3, 5)
    )

    df = features.next_day_training_set(spark, small_data)
    standalone_model = fit(
        part(df, "train"),
        "next_rate",
        TreeSettings(trees=2, learning_rate=0.5, max_depth=5),
    )
    for model in (standalone_model, load_model(Store(spark, str(tmp_path)))):
        trial = trials[model.settings.max_depth, model.settings.trees]
        assert trial.is_best or model is standalone_model
        scored_rows = model.transform(part(df, "test")).collect()
        assert rmse(scored_rows, "next_rate", "predicted_rate") == pytest.approx(
            trial.test_rmse
        )


def test_permutation_importance_permutes_feature_across_all_rows(spark, as_if_huge):
    df = spark.range(2_000).selectExpr(
        "string(id) AS ticker",
        "date'2025-01-01' AS rate_date",
        *(f"double(id) AS {name}" for name in FEATURES),
    )
    scorer = SQLTransformer(
        statement="SELECT *, momentum AS predicted_rate FROM __THIS__"
    )
    zero_label_rows = compute_permutation_importance(
        scorer, df.selectExpr("*", "0d AS label"), "label"
    ).collect()
    assert [row.importance for row in zero_label_rows] == [0] * 5

    first, *others = compute_permutation_importance(
        scorer, df.withColumn("label", df.momentum), "label"
    ).collect()
    assert (first.feature_name, first.importance) == (
        "momentum",
        pytest.approx(2_000 / math.sqrt(6), rel=0.05),
    )
    assert [(row.feature_name, row.importance) for row in others] == [
        (name, 0) for name in FEATURES[:4]
    ]


def test_shapley_values_average_marginal_effects_over_all_feature_orderings(spark):
    def predict(values):
        return values["rate_lag1"] * values["rate_lag3"] * values["momentum"] + max(
            values["rate_lag5"], values["momentum"]
        )

    formula = "rate_lag1 * rate_lag3 * momentum + greatest(rate_lag5, momentum)"
    scorer = SQLTransformer(
        statement=f"SELECT *, {formula} AS predicted_rate FROM __THIS__"
    )
    sample = dict(zip(FEATURES, (2.0, -3.0, 5.0, 7.0, 4.0)))
    baseline = dict(zip(FEATURES, (1.0, 0.5, 0.0, 1.0, 2.0)))
    marginal_effects = defaultdict(list)
    for ordering in permutations(FEATURES):
        inputs = dict(baseline)
        for name in ordering:
            previous_prediction, inputs[name] = predict(inputs), sample[name]
            marginal_effects[name].append(predict(inputs) - previous_prediction)
    df = spark.createDataFrame([{"ticker": "A", "rate_date": day(0), **sample}])
    actual = {
        row.feature_name: row.contribution
        for row in compute_shapley_contributions(scorer, df, baseline).collect()
    }
    assert actual == pytest.approx(
        {name: fmean(values) for name, values in marginal_effects.items()}
    )


def test_attributions_sum_to_saved_model_predictions(spark, awkward_data, tmp_path):
    model_kwargs = {"model_dir": str(tmp_path), "settings": FAST_TREE_SETTINGS}
    attributions = models.prediction_attributions(
        spark, awkward_data, **model_kwargs
    ).collect()
    totals = {row.ticker: row.base_value for row in attributions}
    for row in attributions:
        totals[row.ticker] += row.contribution
    predictions = models.predict_latest(spark, awkward_data, **model_kwargs).collect()
    assert len(attributions) == 5 * len(predictions)
    assert totals == pytest.approx(
        {row.ticker: row.predicted_rate for row in predictions}
    )


@pytest.mark.parametrize(("dates", "held_out"), [(10, 0), (11, 1), (30, 5)])
def test_short_constant_history_trains_or_returns_no_rows(
    spark, tmp_path, dates, held_out
):
    data_dir = deliver(
        tmp_path,
        "rate_history",
        [("A", day(offset), 0.25, make_timestamp()) for offset in range(dates)],
    )
    rows = models.train_rate_model(
        spark, data_dir, settings=FAST_TREE_SETTINGS
    ).collect()
    assert [(row.predicted_rate, row.rmse, row.r2) for row in rows] == [
        (0.25, 0, None)
    ] * held_out
