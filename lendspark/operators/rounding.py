"""Round fractional loans to whole shares without losing income, using Euler partitions (Gabow, 1976).

Fractions are represented in binary and cleared from the least significant bit up. At each bit, the loans that
have it set are paired within every book and within every ticker. The pairs form paths and cycles, along
which loans are alternately rounded up and down, preserving each pair's total. Each path or cycle splits into two
alternating components (``team``), and the one with the higher income is rounded up. A loan is left unpaired
only where a total is odd, and an odd total has room for one more unit.

Components are labelled by pointer doubling, so a path or cycle of any length is distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    least,
    lit,
    nullif,
    shiftright,
    when,
)

from lendspark.operators.series import number_rows
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize_as_table, materialize

LOAN_KEYS = ["book_id", "ticker"]
# Prevents floating-point error from truncating a fraction that falls just below a unit boundary.
ROUNDING_TOLERANCE = 1e-6


def binary_fraction(shares: Column, digits: int) -> Column:
    """Return the fractional part in whole units of ``2 ** -digits``, rounded down."""
    return floor(shares % 1 * 2**digits + ROUNDING_TOLERANCE)


def round_preserving_totals(loans: DataFrame, digits: int) -> DataFrame:
    """Round each loan's ``shares`` so that every book and ticker total is also rounded to its floor or ceiling.

    Fractions are first truncated to ``digits`` binary digits. Income never falls below that of the truncated loans.
    """
    fractions = loans.select(
        *LOAN_KEYS,
        "predicted_rate",
        binary_fraction(col("shares"), digits).alias("units")
    )
    fractional_loans = materialize(
        number_rows(fractions.filter(col("units") > 0), [], LOAN_KEYS, "loan")
    )
    for _ in range(digits):
        loans_to_round_up = _select_loans_to_round_up(
            fractional_loans.filter(col("units") % 2 == 1)
        )
        halved_units = shiftright(col("units") + coalesce("rise", lit(0)), 1)
        fractional_loans = materialize_as_table(
            fractional_loans.join(loans_to_round_up, "loan", "left")
            .withColumn("units", halved_units)
            .drop("rise")
        )
    rounded_shares = floor("shares") + coalesce("units", lit(0))
    return (
        loans.join(fractional_loans.select(*LOAN_KEYS, "units"), LOAN_KEYS, "left")
        .withColumn("shares", rounded_shares)
        .drop("units")
    )


def _select_loans_to_round_up(odd_loans: DataFrame) -> DataFrame:
    """Return the loans whose component earns more than the opposite one, or has none. Ties go to the lower label."""
    paired_loans = materialize(
        _with_partner(
            _with_partner(odd_loans, "book_id", "book_partner"),
            "ticker",
            "ticker_partner",
        )
    )
    components = _label_components(paired_loans)
    partner_components = components.toDF("partner", "rival")
    members = paired_loans.withColumn(
        "partner", coalesce("book_partner", "ticker_partner", "loan")
    )
    members = materialize(
        members.join(components, "loan").join(partner_components, "partner")
    )
    incomes = materialize(
        members.groupBy("team", "rival").agg(F.sum("predicted_rate").alias("income"))
    )
    opposite_incomes = incomes.select(
        col("team").alias("rival"), col("income").alias("rival_income")
    )
    income = col("income")
    opposite_income = col("rival_income")
    should_round_up = (income > opposite_income) | (
        (income == opposite_income) & (col("team") <= col("rival"))
    )
    selected_components = (
        incomes.join(opposite_incomes, "rival")
        .filter(should_round_up)
        .select("team", lit(1).alias("rise"))
    )
    return (
        GroupSizes.measure(members, ["team"])
        .lookup(members, selected_components, "inner")
        .select("loan", "rise")
    )


def _with_partner(loans: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Pair consecutive loans within each book or ticker and add the partner's id, which is null for an unpaired loan."""
    pair_window = Window.partitionBy(group_col, shiftright(col("place") - 1, 1))
    partner_id = nullif(F.sum("loan").over(pair_window) - col("loan"), lit(0))
    return (
        number_rows(loans, [group_col], ["loan"], "place")
        .withColumn(output_col, partner_id)
        .drop("place")
    )


def _label_components(paired_loans: DataFrame) -> DataFrame:
    """Label each loan's component (``team``) with its smallest loan id on a cycle, or its negated last loan id on a path."""
    two_hop_edges = paired_loans.select(
        col("book_partner").alias("loan"), col("ticker_partner").alias("next")
    ).dropna()
    initial_label = when(col("next").isNull(), -col("loan")).otherwise(col("loan"))
    state = materialize(
        paired_loans.join(two_hop_edges, "loan", "left").select(
            "loan", "next", initial_label.alias("team")
        )
    )
    while True:
        # A loan whose pointer has reached the end of its path joins to itself, so no join key occurs more than twice.
        successors = state.select("loan", "next", "team").toDF(
            "target", "next_ahead", "team_ahead"
        )
        state = materialize_as_table(
            state.withColumn("target", coalesce("next", "loan"))
            .join(successors, "target")
            .select(
                "loan",
                col("next_ahead").alias("next"),
                least("team", "team_ahead").alias("team"),
                (col("team_ahead") < col("team")).alias("changed"),
            )
        )
        if not state.agg(bool_or("changed")).first()[0]:
            return state.select("loan", "team")
