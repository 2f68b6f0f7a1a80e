"""Integrity reports and lookups over the warehouse's banks and reviews tables.

Reviews are aggregated by ``bank_id`` before the join to banks, so no report joins or shuffles individual reviews.
Grouping and rounding follow SQL semantics: nulls form their own group, and halves round away from zero.
"""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import round_half_away, rounded_ratio
from starsift.plans.scratch import materialize
from starsift.plans.sizing import broadcast_if_small
from starsift.plans.tallies import aggregate_measures

RECENT_DAYS = 30

_QUOTED_OR_COMMENT = re.compile(
    r"""(?P<quoted>\b[rR]'[^']*'|'(?:\\.|[^\\'])*'|"(?:\\.|[^\\"])*"|`[^`]*`)|--[^\n]*|/\*(?!\+).*?\*/""",
    re.DOTALL,
)
_READ_ONLY_COMMAND = re.compile(
    r"(explain\s+(?:(?:extended|codegen|cost|formatted)\s+)?|desc(?:ribe)?\s+(?:(?:table|query)\s+)?)?(.*)",
    re.DOTALL | re.IGNORECASE,
)

# Columns that should never be null, keyed by the name of their null-count metric.
CHECKED_COLUMNS = {
    "null_review_text": "review_text",
    "null_rating": "rating",
    "null_sentiment_label": "sentiment_label",
    "null_sentiment_score": "sentiment_score",
    "null_theme": "identified_theme",
    "null_review_date": "review_date",
}

_FINITE = "abs(sentiment_score) < double('inf')"
_MEASURES = {
    "positive": ("sentiment_label", "count_if(sentiment_label = 'positive')"),
    "negative": ("sentiment_label", "count_if(sentiment_label = 'negative')"),
    "score_count": ("sentiment_score", f"count_if({_FINITE})"),
    "score_sum": ("sentiment_score", f"sum(sentiment_score) filter (where {_FINITE})"),
    **{
        name: (column, f"count_if({column} is null)")
        for name, column in CHECKED_COLUMNS.items()
    },
}


def aggregate_reviews(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate review counts and sums. Integrity reports accept a finer-grained aggregate in place of the reviews."""
    return aggregate_measures(reviews, keys, _MEASURES)


def with_bank_names(
    reviews: DataFrame, banks: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``bank_name`` by joining on ``bank_id``."""
    return reviews.join(
        broadcast_if_small(banks.select("bank_id", "bank_name")), "bank_id", how
    )


def get_reviews_with_bank_names(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return all stored reviews, with ``bank_name`` placed after ``bank_id``."""
    keys = ["review_id", "bank_id"]
    return with_bank_names(reviews, banks).select(
        *keys, "bank_name", *reviews.drop(*keys).columns
    )


def compute_bank_metrics(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute all per-bank metrics, including for banks without reviews. Spark prunes any that are not selected."""
    review_count = F.sum("tallied")
    rated_count = F.expr("sum(tallied) filter (where rating is not null)")
    return (
        banks.join(aggregate_reviews(reviews, "bank_id", "rating"), "bank_id", "left")
        .groupBy("bank_name")
        .agg(
            F.expr("coalesce(sum(tallied), 0) as total_reviews"),
            rounded_ratio(F.expr("sum(rating * tallied)"), rated_count, 2).alias(
                "avg_rating"
            ),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            rounded_ratio(F.sum("positive") * 100, review_count, 1).alias(
                "pct_positive"
            ),
            rounded_ratio(F.sum("negative") * 100, review_count, 1).alias(
                "pct_negative"
            ),
            round_half_away(
                F.expr("try_divide(sum(score_sum), sum(score_count))"), 4
            ).alias("avg_sentiment_score"),
            F.expr(f"coalesce(sum({' + '.join(CHECKED_COLUMNS)}), 0) as null_values"),
        )
    )


def review_counts(metrics: DataFrame) -> DataFrame:
    """Select review counts per bank from :func:`compute_bank_metrics`, in descending order."""
    return metrics.select("bank_name", "total_reviews").orderBy(
        F.desc("total_reviews"), "bank_name"
    )


def rating_stats(metrics: DataFrame) -> DataFrame:
    """Select mean, min and max ratings from :func:`compute_bank_metrics`, by descending mean with nulls first."""
    stats = metrics.select("bank_name", "avg_rating", "min_rating", "max_rating")
    return stats.orderBy(F.desc_nulls_first("avg_rating"), "bank_name")


def sentiment_score(metrics: DataFrame) -> DataFrame:
    """Select mean sentiment scores from :func:`compute_bank_metrics` for banks with reviews, in descending order."""
    avg_scores = metrics.filter("total_reviews > 0").select(
        "bank_name", "avg_sentiment_score"
    )
    return avg_scores.orderBy(F.desc_nulls_first("avg_sentiment_score"), "bank_name")


def _counts_by(banks: DataFrame, reviews: DataFrame, column: str) -> DataFrame:
    aggregated = with_bank_names(
        aggregate_reviews(reviews, "bank_id", column), banks, "inner"
    )
    return aggregated.groupBy("bank_name", column).agg(F.sum("tallied").alias("count"))


def sentiment_distribution(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the count and percentage of each sentiment label within each bank."""
    percentage = rounded_ratio(
        F.col("count") * 100, F.sum("count").over(Window.partitionBy("bank_name")), 1
    )
    distribution = _counts_by(banks, reviews, "sentiment_label").withColumn(
        "percentage", percentage
    )
    return distribution.orderBy("bank_name", F.desc("count"), "sentiment_label")


def theme_counts(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count stored reviews per bank and theme."""
    return _counts_by(banks, reviews, "identified_theme").orderBy(
        "bank_name", F.desc("count"), "identified_theme"
    )


def rating_counts(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count stored reviews per bank and star rating."""
    return _counts_by(banks, reviews, "rating").orderBy(
        "bank_name", F.asc_nulls_last("rating")
    )


def count_nulls(reviews: DataFrame) -> DataFrame:
    """Return a single row with the null count of each checked column."""
    return aggregate_reviews(reviews).select(*CHECKED_COLUMNS).fillna(0)


def rating_bank_cells(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the rating-by-bank crosstab in long format. ``review_count`` is null for empty cells."""
    counts = materialize(
        _counts_by(banks, reviews.filter("rating is not null"), "rating")
    )
    ratings = counts.agg(F.collect_set("rating")).scalar()
    counts_by_rating = F.expr(
        "map_from_entries(collect_list(struct(rating, count))) as counts"
    )
    bank_counts = counts.groupBy("bank_name").agg(counts_by_rating)
    cells = bank_counts.withColumn("ratings", ratings).selectExpr(
        "*", "explode(ratings) as rating"
    )
    return cells.selectExpr("rating", "bank_name", "counts[rating] as review_count")


def pivot_ratings_by_bank(cells: DataFrame) -> DataFrame:
    """Pivot the output of :func:`rating_bank_cells` to one column per bank."""
    bank_names = sorted(
        row.bank_name for row in cells.select("bank_name").distinct().collect()
    )
    pivoted = cells.groupBy("rating").pivot("bank_name", bank_names).max("review_count")
    return pivoted.toDF(*_deduplicate_column_names(pivoted.columns)).orderBy("rating")


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate column names, comparing case-insensitively as Spark does."""
    seen = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def find_reviews(
    banks: DataFrame,
    reviews: DataFrame,
    bank: str | None = None,
    label: str | None = "negative",
    theme: str | None = None,
    days: int = RECENT_DAYS,
    until: datetime.date | None = None,
) -> DataFrame:
    """Return matching reviews from the ``days`` days ending on ``until`` (default: the latest review date).

    A ``bank``, ``label`` or ``theme`` of None matches any value. The date bounds are literals in the plan, so
    predicate pushdown can skip row groups outside the range.
    """
    end_date_str = (
        reviews.selectExpr("string(max(review_date))").first()[0]
        if until is None
        else until.isoformat()
    )
    end_date = F.lit(end_date_str).cast("date")
    filtered = with_bank_names(
        reviews.filter(
            F.col("review_date").between(F.date_sub(end_date, days - 1), end_date)
        ),
        banks,
        "inner",
    )
    for column, value in {
        "bank_name": bank,
        "sentiment_label": label,
        "identified_theme": theme,
    }.items():
        if value is not None:
            filtered = filtered.filter(F.col(column) == value)
    return filtered.select(
        "review_id",
        "bank_name",
        "review_date",
        "rating",
        "identified_theme",
        "sentiment_score",
        "review_text",
    )


def run_sql(
    banks: DataFrame, reviews: DataFrame, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run a Spark SQL query over ``banks`` and ``reviews``, with optional ``:name`` parameters.

    The query may be prefixed with EXPLAIN or DESCRIBE; DESCRIBE also accepts a table name. The query runs as the body
    of a WITH clause, so it cannot modify a table and leaves no temporary view in the session.
    """
    uncommented = (
        _QUOTED_OR_COMMENT.sub(lambda match: match["quoted"] or " ", statement)
        .strip()
        .rstrip("; \t\r\n")
    )
    command, body = _READ_ONLY_COMMAND.fullmatch(uncommented).groups("")
    if command.lower().startswith("desc"):
        command = "describe query "
        body = f"table {body}" if re.fullmatch(r"`?\w+`?", body) else body
    body = body.replace("{", "{{").replace("}", "}}")
    query = f"{command}with banks as (select * from {{banks}}), reviews as (select * from {{reviews}}) (\n{body}\n)"
    return banks.sparkSession.sql(query, args=parameters, banks=banks, reviews=reviews)
