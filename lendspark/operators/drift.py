"""Daily feature drift relative to a model's training data."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    sequence,
    stack,
    struct,
    transform,
)

from lendspark.functions.rolling import so_far
from lendspark.operators.features import FEATURES
from lendspark.operators.quantiles import quantiles

# Number of baseline quantile bins. Binning underestimates the KS distance by less than 1 / QUANTILE_BINS.
QUANTILE_BINS = 500
DECIMALS = 10


def compute_daily_drift(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare each rate_date and feature with ``baseline``: row counts, means and Kolmogorov-Smirnov distance.

    Each baseline quantile and each interval between quantiles gets its own bucket (``cell``), so ties lose no accuracy.
    Rows are pre-aggregated by bucket before any shuffle, to roughly ``2 * QUANTILE_BINS`` counts per date and feature.
    """
    train_count = baseline.count()
    rounded_df = baseline.select(
        *(F.round(name, DECIMALS).alias(name) for name in FEATURES)
    )
    edges = quantiles(
        rounded_df, train_count, lambda fraction: floor(QUANTILE_BINS * fraction)
    )

    feature_window = Window.partitionBy("feature_name")
    baseline_stats = _count_by_cell(baseline, edges).select(
        "feature_name",
        "cell",
        (
            F.sum("rows").over(so_far(feature_window.orderBy("cell"))) / train_count
        ).alias("share"),
        "total",
    )
    # Baseline CDF as an array: the fraction of rows below each bucket. One row per feature, so safe to broadcast.
    baseline_cdf = transform(
        sequence(lit(0), lit(2 * QUANTILE_BINS + 4)),
        lambda bucket: coalesce(
            array_max(F.filter("cells", lambda x: x["cell"] < bucket)["share"]),
            lit(0.0),
        ),
    )
    baseline_stats = (
        baseline_stats.groupBy("feature_name")
        .agg(
            collect_list(struct("cell", "share")).alias("cells"),
            F.sum("total").alias("train_total"),
        )
        .select(
            "feature_name",
            baseline_cdf.alias("below"),
            (col("train_total") / train_count).alias("train_mean"),
        )
    )

    date_window = Window.partitionBy("rate_date", "feature_name")
    bucket_counts = _count_by_cell(df, edges, "rate_date").withColumns(
        {
            "through": F.sum("rows").over(so_far(date_window.orderBy("cell"))),
            "tickers": F.sum("rows").over(date_window),
        }
    )
    lower_cdf_diff = (col("through") - col("rows")) / col("tickers") - get(
        "below", col("cell")
    )
    upper_cdf_diff = col("through") / col("tickers") - get("below", col("cell") + 1)
    return (
        bucket_counts.join(broadcast(baseline_stats), "feature_name")
        .groupBy("rate_date", "feature_name", "tickers")
        .agg(
            lit(train_count).cast("long").alias("train_rows"),
            (F.sum("total") / col("tickers")).alias("mean_value"),
            F.max("train_mean").alias("train_mean"),
            F.max(greatest(F.abs(lower_cdf_diff), F.abs(upper_cdf_diff))).alias(
                "drift"
            ),
        )
    )


def _count_by_cell(
    df: DataFrame, edges: dict[str, list[float]], *keys: str
) -> DataFrame:
    def build_splits(values: list[float]) -> list[float]:
        points = [0.0, *filter(math.isfinite, values)]
        return sorted(
            {
                -math.inf,
                *points,
                *(math.nextafter(point, math.inf) for point in points),
                math.inf,
            }
        )

    rounded_cols = {
        f"{name}_rounded": F.round(name, DECIMALS) + 0.0 for name in FEATURES
    }
    binned_df = Bucketizer(
        splitsArray=[build_splits(edges[name]) for name in FEATURES],
        inputCols=list(rounded_cols),
        outputCols=[f"{name}_cell" for name in FEATURES],
        handleInvalid="keep",
    ).transform(df.withColumns(rounded_cols))
    stack_args = (
        column
        for name in FEATURES
        for column in (lit(name), col(f"{name}_cell").cast("int"), col(name))
    )
    unpivoted_df = binned_df.select(
        *keys,
        stack(lit(len(FEATURES)), *stack_args).alias("feature_name", "cell", "value"),
    )
    return unpivoted_df.groupBy(*keys, "feature_name", "cell").agg(
        count("*").alias("rows"), F.sum("value").alias("total")
    )
