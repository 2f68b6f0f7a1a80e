"""Score and rating distribution statistics for histograms, density curves, scatter plots and box plots."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.insights import (
    MODELS,
    get_reviews_with_bank,
    aggregate_by_bank,
    unpivot_by_model,
    prepare_insights,
)
from starsift.plans.quantiles import exact_quantiles, range_partition_frequencies
from starsift.plans.sizing import broadcast_if_measured_small

BINS = 30
CURVE_POINTS = 200
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
PERCENTILES = (5, 25, 50, 75, 95)
WHISKER_IQR_FACTOR = 1.5

# Tolerance that stops floating-point error from pushing a value across a bin edge or outlier fence.
_EPSILON = 1e-9

# This cell width and number of terms make the series in score_density accurate to about 12 digits.
_CELLS_PER_BANDWIDTH = 4
_SERIES_TERMS = 16


def _get_scores_by_model(scored: DataFrame) -> DataFrame:
    return unpivot_by_model(get_reviews_with_bank(scored), "score", "bank").filter(
        "score is not null"
    )


def score_summary(scored: DataFrame) -> DataFrame:
    """Compute each model's score count, mean, standard deviation, min, max and exact quartiles."""
    prepared = prepare_insights(scored)
    stats_exprs = [
        f"struct('{model}' as model, count({score_col}) as score_count, avg({score_col}) as mean_score,"
        f" stddev({score_col}) as std_score, min({score_col}) as min_score, max({score_col}) as max_score)"
        for model, score_col in ((model, f"{model}_score") for model in MODELS)
    ]
    summary_stats = prepared.selectExpr(
        f"array({', '.join(stats_exprs)}) as models"
    ).selectExpr("inline(models)")
    value_counts = (
        unpivot_by_model(prepared, "score")
        .dropna()
        .groupBy("model", "score")
        .count()
        .toDF("model", "value", "frequency")
    )
    quartiles = exact_quantiles(
        range_partition_frequencies(value_counts, ["model"]), ["model"], QUARTILES
    )
    return summary_stats.join(quartiles, "model", "left").select(
        "model",
        "score_count",
        "mean_score",
        "std_score",
        "min_score",
        *QUARTILES,
        "max_score",
    )


def compute_box_plot_stats(scored: DataFrame, column: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of ``column`` for each bank."""
    value_counts = aggregate_by_bank(scored, column).selectExpr(
        "bank", f"double({column}) as value", "tallied as frequency"
    )
    frequencies = range_partition_frequencies(
        value_counts.filter("value is not null"), ["bank"]
    )
    quartiles = broadcast_if_measured_small(
        exact_quantiles(frequencies, ["bank"], QUARTILES)
    )
    fence_offset = f"{WHISKER_IQR_FACTOR} * (q3 - q1)"
    is_inlier = F.expr(
        f"value between q1 - {fence_offset} - {_EPSILON} and q3 + {fence_offset} + {_EPSILON}"
    )
    return (
        frequencies.join(quartiles, "bank")
        .withColumn("inside", is_inlier)
        .groupBy("bank")
        .agg(
            F.sum("frequency").alias("value_count"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.expr("min(if(inside, least(value, q1), q1)) as whisker_low"),
            F.expr("max(if(inside, greatest(value, q3), q3)) as whisker_high"),
            F.expr("sum(if(inside, 0, frequency)) as outlier_count"),
        )
    )


def approx_score_quantiles(
    scored: DataFrame, column: str = "distilbert_score", accuracy: int = 1_000
) -> DataFrame:
    """Estimate five percentiles per bank using a bounded-size sketch with relative rank error ``1 / accuracy``."""
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in PERCENTILES], accuracy
    ).alias("estimates")
    bank_percentiles = (
        get_reviews_with_bank(scored)
        .filter(F.col(column).isNotNull())
        .groupBy("bank")
        .agg(F.count("*").alias("score_count"), estimates)
    )
    exploded = bank_percentiles.selectExpr(
        "*", f"inline(arrays_zip(array{PERCENTILES}, estimates)) as (pct, approx_score)"
    )
    return exploded.select("bank", "pct", "score_count", "approx_score")


def score_histogram(scored: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Count each bank's scores in equal-width bins over the model's range across all banks, including empty bins."""
    scores = _get_scores_by_model(scored)
    bin_params = (
        scores.groupBy("model")
        .agg(F.min("score").alias("low"), F.max("score").alias("high"))
        .selectExpr(
            "model",
            "if(low = high, low - 0.5, low) as start",
            f"if(low = high, 1D, high - low) / {num_bins} as width",
        )
    )
    bin_counts = (
        scores.join(broadcast_if_measured_small(bin_params), "model")
        .withColumn(
            "bin",
            F.expr(
                f"int(least(1 + floor((score - start) / width + {_EPSILON}), {num_bins}))"
            ),
        )
        .groupBy("model", "bank", "start", "width", "bin")
        .count()
        .groupBy("model", "bank", "start", "width")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) as counts"))
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(1, {num_bins})) as bin"
    ).selectExpr(
        "model",
        "bank",
        "bin",
        "round(start + (bin - 1) * width, 9) as bin_start",
        "round(start + bin * width, 9) as bin_end",
        "coalesce(counts[bin], 0) as review_count",
    )


def score_scatter_grid(scored: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram of the two models' scores for each bank, on a grid from -1 to 1."""
    in_range = get_reviews_with_bank(scored).filter(
        " and ".join(f"{model}_score between -1 and 1" for model in MODELS)
    )
    bin_cols = [
        F.expr(
            f"int(least(1 + floor({num_bins / 2}D * ({model}_score + 1) + {_EPSILON}), {num_bins})) as {model}_bin"
        )
        for model in MODELS
    ]
    return in_range.groupBy("bank", *bin_cols).agg(F.count("*").alias("review_count"))


def score_density(
    scored: DataFrame, num_points: int = CURVE_POINTS, num_bins: int = BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) for each model and bank with non-constant scores.

    ``scaled_count`` scales the curve to match :func:`score_histogram`. To avoid evaluating every score at every point,
    scores are aggregated into a few moments per narrow cell, as in the fast Gauss transform (Greengard and Strain,
    1991), and only cells are evaluated at each point. With u and d the offsets of point and score from the cell centre,
    exp(-(u - d)^2 / 2) = exp(-u^2 / 2) * sum over k of u^k / k! * d^k exp(-d^2 / 2).
    """
    scores = _get_scores_by_model(scored)
    model_window = Window.partitionBy("model")
    kde_params = broadcast_if_measured_small(
        scores.groupBy("model", "bank")
        .agg(
            F.expr("count(*) as n"),
            F.expr("stddev(score) * pow(count(*), -0.2D) as bandwidth"),
            F.expr("min(score) as origin"),
            F.expr("max(score) as top"),
        )
        .withColumns(
            {
                "low": F.min("origin").over(model_window),
                "high": F.max("top").over(model_window),
            }
        )
        .filter("origin < top and bandwidth > 0")
    )
    moment_orders = range(_SERIES_TERMS)
    cell_moments = (
        scores.join(kde_params, ["model", "bank"])
        .selectExpr("model", "bank", "(score - origin) / bandwidth as z")
        .selectExpr(
            "*", f"rint(z * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} as centre"
        )
        .selectExpr("*", "z - centre as d")
        .selectExpr("*", "exp(-d * d / 2) as damping")
        .groupBy("model", "bank", "centre")
        .agg(
            *[
                F.expr(f"sum(damping{' * d' * k}) / {math.factorial(k)} as moment_{k}")
                for k in moment_orders
            ]
        )
    )
    series_expr = "0D"
    for k in reversed(moment_orders):
        series_expr = f"moment_{k} + u * ({series_expr})"
    density_expr = f"sum(if(abs(u) < 40, exp(-u * u / 2) * ({series_expr}), 0D) / (n * bandwidth * sqrt(2 * pi())))"
    return (
        cell_moments.join(kde_params, ["model", "bank"])
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) as point_no")
        .selectExpr("*", f"low + point_no * (high - low) / {num_points - 1} as x")
        .selectExpr("*", "(x - origin) / bandwidth - centre as u")
        .groupBy("model", "bank", "point_no")
        .agg(
            F.max("x").alias("x"),
            F.expr(density_expr).alias("density"),
            F.expr("max(n * (high - low)) as area"),
        )
        .withColumn("density", F.expr("if(density < 1e-12, 0D, density)"))
        .selectExpr(
            "model",
            "bank",
            "point_no",
            "x",
            "density",
            f"density * area / {num_bins} as scaled_count",
        )
    )
