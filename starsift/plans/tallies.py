"""Additive aggregates (counts and sums) that let several reports share a single scan.

Re-aggregating these measures gives the same result as aggregating the source rows. Each report first aggregates its
input by the keys it needs, so a job with many reports can pass them all one fine-grained pre-aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_aggregated(df: DataFrame) -> bool:
    """Return whether the DataFrame has already been aggregated by :func:`aggregate_measures`."""
    return "tallied" in df.columns


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute the row count (``tallied``) and every measure whose input column is present, grouped by ``keys``.

    ``measures`` maps each measure name to its source column and an additive SQL aggregate over it. Spark prunes the
    measures that a report does not use, and does not read their columns.
    """
    if is_aggregated(df):
        agg_exprs = [
            f"sum({name}) as {name}"
            for name in ["tallied", *measures]
            if name in df.columns
        ]
    else:
        measure_exprs = [
            f"{expr} as {name}"
            for name, (column, expr) in measures.items()
            if column in df.columns
        ]
        agg_exprs = ["count(*) as tallied", *measure_exprs]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def per_bank_and_overall(
    subtotals_df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Roll up per-bank subtotals into one row per non-null bank (scope ``bank``) and a grand total (scope ``all``)."""
    # A rollup of empty input has no grand total row, so add an all-null row that the aggregates ignore.
    null_row_df = subtotals_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(null) as bank"
    )
    grouped = subtotals_df.unionByName(null_row_df, allowMissingColumns=True).rollup(
        "bank"
    )
    rollup_df = grouped.agg(
        F.expr("if(grouping(bank) = 1, 'all', 'bank') as scope"), *agg_exprs
    )
    return rollup_df.filter("scope = 'all' or bank is not null").select(
        "scope", *rollup_df.drop("scope").columns
    )
