"""Permutation importance and Shapley values. Both are model-agnostic, so they work with any scorer."""

from collections.abc import Mapping
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendspark.functions import metrics
from lendspark.operators.features import FEATURES
from lendspark.operators.model import PREDICTION, Scorer, score
from lendspark.operators.series import number_rows
from lendspark.workspace import spread

UNSHUFFLED = "none"
NUM_COALITIONS = 2 ** len(FEATURES)


def compute_permutation_importance(
    model: Scorer | None, test_df: DataFrame, label: str, seed: int = 42
) -> DataFrame:
    """Return the increase in RMSE when each feature is permuted across all test rows.

    Rows are numbered in two independent hash orders and joined on row number. This gives a uniform
    permutation of the whole table that is deterministic across retries.
    """
    keys = ["ticker", "rate_date"]
    variant = col("variant")

    def number_by_hash(salt: int, *columns: Column | str) -> DataFrame:
        sort_keys = [xxhash64(lit(seed), lit(salt), *keys), *keys]
        return number_rows(
            test_df.select(*keys, *columns), [], sort_keys, "place"
        ).drop(*keys)

    def variant_rmse(name: str) -> Column:
        return metrics.rmse(label, when(variant == name, col(PREDICTION)))

    def feature_result(name: str) -> Column:
        sort_key = variant_rmse(UNSHUFFLED) - variant_rmse(name)
        return struct(
            sort_key.alias("order"),
            lit(name).alias("name"),
            variant_rmse(name).alias("rmse"),
        )

    permuted_cols = {
        name: when(variant == name, col("donor")[name]).otherwise(col(name))
        for name in FEATURES
    }
    variants_df = (
        number_by_hash(0, label, *FEATURES)
        .join(number_by_hash(1, struct(*FEATURES).alias("donor")), "place")
        .transform(spread, "place")
        .withColumn("variant", explode(lit([UNSHUFFLED, *FEATURES])))
        .withColumns(permuted_cols)
    )
    summary_df = score(model, variants_df).agg(
        count_if(col("variant") == UNSHUFFLED).alias("test_rows"),
        variant_rmse(UNSHUFFLED).alias("base_rmse"),
        sort_array(array(*map(feature_result, FEATURES))).alias("findings"),
    )
    return (
        summary_df.filter(col("test_rows") > 0)
        .select("*", posexplode("findings").alias("index", "finding"))
        .select(
            col("finding.name").alias("feature_name"),
            "test_rows",
            "base_rmse",
            col("finding.rmse").alias("shuffled_rmse"),
            (col("finding.rmse") - col("base_rmse")).alias("importance"),
            (col("index") + 1).alias("importance_rank"),
        )
    )


def compute_shapley_contributions(
    model: Scorer | None, features: DataFrame, baseline: Mapping[str, float]
) -> DataFrame:
    """Decompose each row's prediction into the prediction at ``baseline`` and one contribution per feature.

    These are exact baseline Shapley values (Sundararajan and Najmi, 2020). The model scores all 32
    coalitions, taking member features from the row and the rest from the baseline. Each contribution
    is a fixed weighted sum of those scores, and the contributions sum to the prediction minus the base value.
    """
    coalition = col("coalition")
    masked_cols = {
        name: when(bit_get(coalition, lit(bit)) == 1, col(name)).otherwise(
            baseline[name]
        )
        for bit, name in enumerate(FEATURES)
    }
    coalitions_df = (
        spread(features, "ticker")
        .withColumn("actual", struct(*FEATURES))
        .withColumn("coalition", explode(sequence(lit(0), lit(NUM_COALITIONS - 1))))
        .withColumns(masked_cols)
    )

    def feature_contribution(bit: int, name: str) -> Column:
        weight = lit(
            [
                _shapley_weight(coalition_mask, bit)
                for coalition_mask in range(NUM_COALITIONS)
            ]
        )[coalition]
        return struct(
            lit(name).alias("feature_name"),
            F.max(col("actual")[name]).alias("feature_value"),
            F.sum(weight * col(PREDICTION)).alias("contribution"),
        )

    scored_df = score(model, coalitions_df)
    contributions_df = scored_df.groupBy("ticker", "rate_date").agg(
        max_by(PREDICTION, coalition).alias(PREDICTION),
        min_by(PREDICTION, coalition).alias("base_value"),
        array(
            *(feature_contribution(bit, name) for bit, name in enumerate(FEATURES))
        ).alias("shares"),
    )
    return contributions_df.select(
        "ticker", "rate_date", PREDICTION, "base_value", inline("shares")
    )


def _shapley_weight(coalition_mask: int, bit: int) -> float:
    """Return a coalition's weight in a feature's Shapley value: positive if the feature is a member, else negative."""
    num_other_features = (coalition_mask & ~(1 << bit)).bit_count()
    weight = 1 / (len(FEATURES) * comb(len(FEATURES) - 1, num_other_features))
    return weight if coalition_mask >> bit & 1 else -weight
