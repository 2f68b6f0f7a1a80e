"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps a group's distinct values in one task's memory, which does not scale to unrounded scores.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.plans.scratch import materialize


def range_partition_frequencies(
    frequencies: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Range-partition each group's distinct ``value`` and ``frequency`` rows, adding the partition ID as ``range_no``.

    The result is checkpointed so that all consumers see the same sampled range boundaries.
    """
    return materialize(
        frequencies.repartitionByRange(*group_cols, "value").withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def exact_quantiles(
    frequencies: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a linearly interpolated quantile for each named probability.

    Takes the output of :func:`range_partition_frequencies`. Per-range totals identify the ranges that contain the
    quantile positions, and only those are sorted.
    """
    group_window = Window.partitionBy(*group_cols)
    ranges = (
        frequencies.groupBy(*group_cols, "range_no")
        .agg(F.sum("frequency").alias("range_size"))
        .withColumn(
            "range_end", F.sum("range_size").over(group_window.orderBy("range_no"))
        )
        .withColumn("total", F.sum("range_size").over(group_window))
    )
    positions = {
        name: f"(double({probability}) * (total - 1))"
        for name, probability in probabilities.items()
    }
    range_filter = " or ".join(
        f"{pos} between range_end - range_size - 1 and range_end"
        for pos in positions.values()
    )

    cumulative_count = F.sum("frequency").over(
        Window.partitionBy(*group_cols, "range_no").orderBy("value")
    )
    candidates = frequencies.join(
        ranges.filter(range_filter), [*group_cols, "range_no"]
    ).withColumn(
        "at_or_below", F.col("range_end") - F.col("range_size") + cumulative_count
    )
    return candidates.groupBy(*group_cols).agg(
        *[_value_at(pos).alias(name) for name, pos in positions.items()]
    )


def _value_at(position: str) -> Column:
    """Build an aggregate that interpolates the value at a zero-based fractional position in the sorted group."""
    lower = f"min(value) filter (where at_or_below > floor({position}))"
    upper = f"min(value) filter (where at_or_below > ceil({position}))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
