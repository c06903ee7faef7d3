"""Train, save and load the two borrow rate models.

The *same-day* model is used for the desk's allocations. Its label is the feature row's own rate, which
equals ``rate_lag5 + momentum`` (target leakage), so its metrics measure fit rather than forecasting skill.
The *next-day* model uses the next rate as its label and is evaluated on later dates.
"""

from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendspark.operators import features
from lendspark.operators.model import (
    RateModel,
    TreeSettings,
    regression_metrics,
    fit,
    score,
)
from lendspark.plans.inputs import load_latest_feature_rows, load_recorded_rates
from lendspark.publishing import report
from lendspark.sources.filesystem import fingerprint
from lendspark.sources.models import (
    MODEL_ARTIFACT_NAME,
    load_model,
    resolve_model_store,
    save_model,
)
from lendspark.sources.paths import resolve_current_path
from lendspark.sources.store import Store
from lendspark.sources.tables import get_table_path
from lendspark.workspace import as_columns, get_named_dir

SAME_DAY = "borrow_rate"
NEXT_DAY = "next_rate"


def train_and_save(
    store: Store,
    split_df: DataFrame,
    label: str,
    settings: TreeSettings,
    keep_scores: bool = True,
) -> tuple[RateModel | None, DataFrame]:
    """Fit on the 'train' split, save the model and report its metrics on the 'test' split. Call inside a transaction.

    Returns the model and the test predictions with their overall ``rmse`` and ``r2``. Set ``keep_scores=False``
    if only the model is needed: the metrics are then computed without materializing the predictions.
    """
    model = fit(features.part(split_df, "train"), label, settings)
    test_predictions = score(model, features.part(split_df, "test"))
    if keep_scores:
        test_predictions = as_columns(test_predictions)
    metrics = test_predictions.agg(*regression_metrics(label)).first().asDict()
    save_model(store, model)
    report(store, "held_out_accuracy", metrics)
    return model, test_predictions.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.items()}
    )


@dataclass(frozen=True)
class ModelSpec:
    """The training data, label, hyperparameters and storage location of a model of the recorded rates.

    If ``model_dir`` is not set, the model is cached in the shared directory, keyed by the input fingerprint,
    label and hyperparameters. Jobs can then share a model, and changing the data invalidates the cache.
    """

    spark: SparkSession
    data_dir: str
    model_dir: str | None = None
    settings: TreeSettings = TreeSettings()
    label: str = SAME_DAY
    rates_path: str | None = None

    @cached_property
    def folder(self) -> str:
        """The root directory of the model's store."""
        if self.model_dir:
            return self.model_dir
        resolved_path = resolve_current_path(
            self.spark, self.rates_path or get_table_path(self.data_dir, "rate_history")
        )
        data_fingerprint = fingerprint(self.spark, resolved_path)
        return get_named_dir(
            self.spark,
            "models/"
            + "-".join(
                map(str, (self.label, *astuple(self.settings), data_fingerprint))
            ),
        )

    def store(self) -> Store:
        """Return the model's store at its latest commit."""
        return resolve_model_store(self.spark, self.folder)

    def split_rows(self) -> DataFrame:
        """Return labelled features with a train/test ``split``: by date for the next-day model, else by position."""
        rates = load_recorded_rates(self.spark, self.data_dir, self.rates_path)
        if self.label == NEXT_DAY:
            return features.split_by_date(features.build_next_day_rows(rates))
        return features.split_by_position(features.build_feature_rows(rates))

    def train(
        self, split_df: DataFrame | None = None, keep_scores: bool = True
    ) -> tuple[RateModel | None, DataFrame]:
        """Overwrite the saved model via ``train_and_save``. Pass ``split_df`` to reuse a ``split_rows()`` result."""
        with self.store().transaction() as store:
            split_df = self.split_rows() if split_df is None else split_df
            return train_and_save(
                store, split_df, self.label, self.settings, keep_scores
            )

    def load(self, split_df: DataFrame | None = None) -> RateModel | None:
        """Load the saved model, training and saving it first if it does not exist."""
        if MODEL_ARTIFACT_NAME not in self.store():
            self.train(split_df, keep_scores=False)
        return load_model(self.store(), self.label)

    def score_latest(self) -> DataFrame:
        """Return the saved model's ``predicted_rate`` for each ticker on the latest feature date."""
        snapshot = load_latest_feature_rows(self.spark, self.data_dir, self.rates_path)
        return score(self.load(), snapshot).drop(*features.FEATURES)
