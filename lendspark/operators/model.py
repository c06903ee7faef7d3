"""The rate model: gradient-boosted regression trees over the five features, as an MLlib pipeline.

Boosting scans its input once per tree level, or 900 times for the default model. However, trees split
only on binned features, so under squared error, rows that share all five bins are equivalent to one
row with their mean label, weighted by their count. The training rows are therefore pre-aggregated into
*cells*, one per combination of bins. There are at most ``bins ** 5`` cells, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, avg, col, floor, least, lit, var_pop

from lendspark.functions import metrics
from lendspark.operators.boosting import Tree, boost, compute_squared_errors
from lendspark.operators.features import FEATURES
from lendspark.operators.quantiles import quantiles
from lendspark.operators.scoring import Ensemble
from lendspark.operators.series import descending_key, number_rows
from lendspark.sources.tree_files import to_mllib_model
from lendspark.workspace import materialize, distribute_library

BINS = [f"{name}_bin" for name in FEATURES]
VECTOR = "feature_vector"
WEIGHT = "cell_rows"
VARIANCE = "cell_variance"
PREDICTION = "predicted_rate"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters. The defaults are the trading desk's standard model."""

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 3
    seed: int = 42
    bins: int = 32


@dataclass(frozen=True)
class RateModel:
    """A fitted pipeline with the trees, label and training means needed for scoring, evaluation and explanation."""

    pipeline: PipelineModel
    label: str
    settings: TreeSettings
    train_rows: int
    train_means: dict[str, float]
    trees: Sequence[Tree] = field(repr=False)

    def transform(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, as the pipeline does but without walking every tree for every row."""
        distribute_library(features.sparkSession)
        edges = [splits[1:-1] for splits in self.pipeline.stages[0].getSplitsArray()]
        return features.withColumn(
            PREDICTION, Ensemble(edges, self.trees).column(FEATURES)
        )

    def rmse_by_tree_count(self, df: DataFrame) -> dict[int, float]:
        """Return the RMSE after each boosting iteration, in one pass. Each prefix of the ensemble is a valid model."""
        *preprocessing_stages, gbt_model = self.pipeline.stages
        prepared_df = (
            PipelineModel(preprocessing_stages)
            .transform(df)
            .withColumn(WEIGHT, lit(1.0))
        )
        return dict(
            enumerate(
                map(math.sqrt, gbt_model.evaluateEachIteration(prepared_df, "squared")),
                start=1,
            )
        )


# Any model that adds ``predicted_rate`` to feature rows.
Scorer = RateModel | Transformer


@dataclass(frozen=True)
class TrainingCells:
    """Training data pre-aggregated into cells, reusable across models with the same binning."""

    cells: DataFrame
    binner: Bucketizer
    label: str
    bins: int
    rows: int
    means: dict[str, float]

    @classmethod
    def of(cls, train_df: DataFrame, label: str, bins: int) -> TrainingCells | None:
        """Bin and aggregate the training data, or return None if it is empty."""
        columns = [*FEATURES, label]
        count, *means = train_df.agg(F.count("*"), *map(avg, columns)).first()
        if count == 0:
            return None
        bucketizer = Bucketizer(
            splitsArray=_compute_bin_edges(train_df, count, bins),
            inputCols=FEATURES,
            outputCols=BINS,
        )
        return cls(
            _aggregate_cells(bucketizer.transform(train_df), label),
            bucketizer,
            label,
            bins,
            count,
            dict(zip(columns, means)),
        )

    def cells_of(self, df: DataFrame) -> DataFrame:
        """Aggregate another labelled DataFrame into cells using the training bins."""
        return _aggregate_cells(self.binner.transform(df), self.label)

    def grow(self, settings: TreeSettings) -> list[Tree]:
        """Train boosted trees on the cells. Labels are rounded to float32 so results don't depend on row order."""
        rounded_df = self.cells.select(*BINS, col(self.label).cast("float"), WEIGHT)
        return boost(
            rounded_df,
            self.bins,
            settings.trees,
            settings.learning_rate,
            settings.max_depth,
        )

    def model(self, trees: Sequence[Tree], settings: TreeSettings) -> RateModel:
        """Build a model from the first ``settings.trees`` trees."""
        ensemble = to_mllib_model(
            self.cells.sparkSession,
            trees[: settings.trees],
            len(FEATURES),
            featuresCol=VECTOR,
            labelCol=self.label,
            weightCol=WEIGHT,
            predictionCol=PREDICTION,
            maxIter=settings.trees,
            # MLlib fits each tree to twice the residual, so its step size is half the learning rate.
            stepSize=settings.learning_rate / 2,
            maxDepth=settings.max_depth,
            maxBins=self.bins,
            seed=settings.seed,
        )
        pipeline = PipelineModel(
            [self.binner, VectorAssembler(inputCols=BINS, outputCol=VECTOR), ensemble]
        )
        return RateModel(
            pipeline,
            self.label,
            settings,
            self.rows,
            self.means,
            trees[: settings.trees],
        )

    def rmse_by_tree_count(
        self, trees: Sequence[Tree], cells: DataFrame
    ) -> dict[int, float]:
        """Return the row-level RMSE on ``cells`` after each boosting iteration. Each prefix of ``trees`` is a valid model.

        Rows in a cell share one prediction, so their MSE is the squared error of their mean label plus their variance.
        """
        row_count, within_cell_sse = cells.agg(
            F.sum(WEIGHT), F.sum(col(WEIGHT) * col(VARIANCE))
        ).first()
        sse_by_iteration = compute_squared_errors(
            cells.select(*BINS, self.label, WEIGHT), self.bins, trees
        )
        return {
            num_trees: math.sqrt((sse + within_cell_sse) / row_count)
            for num_trees, sse in enumerate(sse_by_iteration, start=1)
        }


def fit(
    train_df: DataFrame, label: str, settings: TreeSettings = TreeSettings()
) -> RateModel | None:
    """Fit one model for all tickers, or return None if ``train_df`` is empty. Row order does not affect the result."""
    cells = TrainingCells.of(train_df, label, settings.bins)
    return cells and cells.model(cells.grow(settings), settings)


def score(model: Scorer | None, features: DataFrame) -> DataFrame:
    """Add ``predicted_rate``. Returns an empty DataFrame if ``model`` is None."""
    if model is None:
        return features.filter(lit(False)).withColumn(
            PREDICTION, lit(None).cast("double")
        )
    return model.transform(features).select(*features.columns, PREDICTION)


def regression_metrics(label: str) -> list[Column]:
    """Return the ``rmse`` and ``r2`` aggregate expressions for scored rows."""
    return [
        metrics.rmse(label, PREDICTION).alias("rmse"),
        metrics.r2(label, PREDICTION).alias("r2"),
    ]


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``rate_rank``, ordering by predicted rate descending and breaking ties by ticker."""
    return number_rows(
        predictions, [], [descending_key(PREDICTION), "ticker"], "rate_rank"
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool. A single fit is a long sequence of short jobs that underuses the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def _compute_bin_edges(train_df: DataFrame, count: int, bins: int) -> list[list[float]]:
    """Compute each feature's bin edges from single-precision quantiles over all rows.

    Quantiles are denser in the tails, where equal-frequency bins would span the widest ranges.
    """

    def bin_index(fraction: Column) -> Column:
        return least(floor(acos(1 - 2 * fraction) * bins / math.pi), lit(bins - 1))

    edges = quantiles(
        train_df.select(*(col(name).cast("float") for name in FEATURES)),
        count,
        bin_index,
    )
    return [
        [-math.inf, *(list(filter(math.isfinite, edges[name])) or [0.0]), math.inf]
        for name in FEATURES
    ]


def _aggregate_cells(binned_df: DataFrame, label: str) -> DataFrame:
    """Return one row per non-empty cell, with its label mean, row count and label variance."""
    cells = binned_df.groupBy(
        *(col(name).cast("int").alias(name) for name in BINS)
    ).agg(
        avg(label).alias(label),
        F.count("*").alias(WEIGHT),
        var_pop(label).alias(VARIANCE),
    )
    return materialize(cells)
