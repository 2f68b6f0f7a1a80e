"""DuckDB reference SQL for :mod:`starsift.queries.insights`."""

from starsift.queries import shared_sql as shared

# verdicts: one row per review and model. scores: rows with a non-null bank and score. spans: score range per model.
_PREDICTIONS = f"""{shared.PREPARED},
verdicts AS (
    SELECT 'vader' AS model, bank, rating, vader_score AS score, vader_label AS verdict FROM prepared
    UNION ALL SELECT 'distilbert', bank, rating, distilbert_score, distilbert_label FROM prepared
),
scores AS (SELECT * FROM verdicts WHERE bank IS NOT NULL AND score IS NOT NULL),
spans AS (SELECT model, min(score) AS lo, max(score) AS hi FROM scores GROUP BY model)"""

_SHARES = """100 * count(*) FILTER (vader_label = 'positive') / count(*) AS pct_positive,
    100 * count(*) FILTER (vader_label = 'negative') / count(*) AS pct_negative"""


def _correlation_sql(x: str, y: str) -> str:
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN round(corr({x}, {y}), 4) + 0.0 END"


def _box_stats_sql(column: str) -> str:
    return f"""
WITH {shared.PREPARED},
measured AS (SELECT bank, {column}::DOUBLE AS x FROM banked WHERE {column} IS NOT NULL),
boxes AS (
    SELECT bank, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM measured GROUP BY bank
),
judged AS (
    SELECT *, greatest(q1 - x, x - q3) - 1.5 * (q3 - q1) > 1e-9 AS outlier FROM measured JOIN boxes USING (bank)
)
SELECT bank, count(*) AS value_count, q1, median, q3, least(min(x) FILTER (NOT outlier), q1) AS whisker_low,
    greatest(max(x) FILTER (NOT outlier), q3) AS whisker_high, count(*) FILTER (outlier) AS outlier_count
FROM judged GROUP BY bank, q1, median, q3
"""


PREPARE_INSIGHTS = f"""
WITH {shared.PREPARED}
SELECT ingest_seq, review_id, bank, vader_label, distilbert_label, identified_theme, year_month FROM prepared
"""

SENTIMENT_BY_BANK = f"""
WITH {shared.PREPARED}
SELECT bank, avg(vader_score) AS vader_mean, avg(distilbert_score) AS distilbert_mean, count(review) AS total_reviews
FROM banked GROUP BY bank
"""

SENTIMENT_BY_RATING = f"""
WITH {shared.PREPARED}
SELECT bank, rating, avg(vader_score) AS vader_mean, avg(distilbert_score) AS distilbert_mean,
    count(review) AS review_count
FROM banked WHERE rating IS NOT NULL GROUP BY bank, rating
"""

LABEL_CROSSTAB = f"""
WITH {_PREDICTIONS}
SELECT bank, model, count(*) FILTER (verdict = 'positive') AS positive,
    count(*) FILTER (verdict = 'neutral') AS neutral,
    count(*) FILTER (verdict = 'negative') AS negative, count(*) - positive - neutral - negative AS unexpected
FROM verdicts WHERE bank IS NOT NULL AND verdict IS NOT NULL GROUP BY bank, model
"""

LABEL_AGREEMENT = f"""
WITH {shared.PREPARED},
counts AS (
    SELECT 'bank' AS scope, bank, count(*) AS review_count,
        count(*) FILTER (vader_label = distilbert_label) AS agree_count
    FROM banked GROUP BY bank
    UNION ALL SELECT 'all', NULL, count(*), count(*) FILTER (vader_label = distilbert_label) FROM prepared
)
SELECT *, agree_count / nullif(review_count, 0) AS agreement_rate FROM counts
"""

SENTIMENT_SHARE = f"""
WITH {shared.PREPARED}
SELECT bank, 100 * avg((vader_label = 'positive')::INT) AS pct_positive,
    100 * avg((vader_label = 'neutral')::INT) AS pct_neutral, 100 * avg((vader_label = 'negative')::INT) AS pct_negative
FROM banked WHERE vader_label IN ('positive', 'neutral', 'negative') GROUP BY bank
"""

SCORE_CORRELATION = f"""
WITH {shared.PREPARED}
SELECT count(*) AS pair_count, {_correlation_sql("vader_score", "distilbert_score")} AS correlation
FROM prepared WHERE vader_score IS NOT NULL AND distilbert_score IS NOT NULL
"""

RATING_SENTIMENT_CORRELATION = f"""
WITH {shared.PREPARED}
SELECT bank, count(*) AS pair_count, avg(rating) AS avg_rating, avg(vader_score) AS avg_vader_score,
    {_correlation_sql("rating", "vader_score")} AS correlation
FROM banked WHERE rating IS NOT NULL AND vader_score IS NOT NULL GROUP BY bank
"""

SCORE_RATING_PIVOT = f"""
WITH {_PREDICTIONS}
SELECT model, bank, {", ".join(f"avg(score) FILTER (rating = {stars}) AS star_{stars}" for stars in range(1, 6))}
FROM verdicts WHERE bank IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY model, bank
"""

MONTHLY_SENTIMENT = f"""
WITH {shared.PREPARED}
SELECT bank, year_month, count(*) AS review_count, avg(vader_score) AS avg_vader_score
FROM banked WHERE year_month IS NOT NULL GROUP BY ALL
ORDER BY bank, year_month
"""

BANK_COMPARISON = f"""
WITH {shared.PREPARED}
SELECT bank, short_name AS bank_short, avg(rating) AS avg_rating, avg(vader_score) AS avg_vader_score,
    count(review_id) AS total_reviews, {_SHARES}
FROM banked LEFT JOIN bank_apps ON bank = bank_name GROUP BY bank, short_name
"""

INSIGHT_REPORT = f"""
WITH {shared.PREPARED}, {shared.THEME_RANKING},
leaders AS (
    SELECT bank, list(identified_theme ORDER BY theme_rank) FILTER (kind = 'driver') AS praised,
        list(identified_theme ORDER BY theme_rank) FILTER (kind = 'pain_point') AS blamed
    FROM board GROUP BY bank
)
SELECT bank, bank_short, total_reviews, avg_rating, avg_vader_score, pct_positive, pct_negative,
    praised[1] AS driver_1, praised[2] AS driver_2, blamed[1] AS pain_point_1, blamed[2] AS pain_point_2
FROM ({BANK_COMPARISON}) LEFT JOIN leaders USING (bank)
"""

BANK_REPORT = f"""
WITH {shared.PREPARED},
modes AS (
    SELECT bank, identified_theme AS top_theme FROM themed GROUP BY bank, identified_theme
    QUALIFY row_number() OVER (PARTITION BY bank ORDER BY count(*) DESC, identified_theme) = 1
)
SELECT bank, count(*) AS review_count, avg(rating) AS avg_rating, {_SHARES}, top_theme,
    avg(vader_score) AS avg_vader_score
FROM banked LEFT JOIN modes USING (bank) GROUP BY bank, top_theme
"""

SCORE_SUMMARY = f"""
WITH {_PREDICTIONS}
SELECT model, count(score) AS score_count, avg(score) AS mean_score, stddev_samp(score) AS std_score,
    min(score) AS min_score, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
    quantile_cont(score, 0.75) AS q3, max(score) AS max_score
FROM (VALUES ('vader'), ('distilbert')) models(model) LEFT JOIN verdicts USING (model) GROUP BY model
"""

SCORE_HISTOGRAM = f"""
WITH {_PREDICTIONS},
widened AS (
    SELECT model, lo - 0.5 * (lo = hi)::INT AS start, (hi + 0.5 * (lo = hi)::INT - start) / 30 AS w FROM spans
),
counts AS (
    SELECT model, bank, least(1 + floor((score - start) / w + 1e-9), 30) AS bin, count(*) AS n
    FROM scores JOIN widened USING (model) GROUP BY ALL
),
bins AS (SELECT model, bank, unnest(range(1, 31)) AS bin FROM (SELECT DISTINCT model, bank FROM scores))
SELECT model, bank, bins.bin::INT AS bin, round(start + (bins.bin - 1) * w, 9) + 0.0 AS bin_start,
    round(start + bins.bin * w, 9) + 0.0 AS bin_end, coalesce(n, 0) AS review_count
FROM bins JOIN widened USING (model) LEFT JOIN counts USING (model, bank, bin)
"""

SCORE_DENSITY = f"""
WITH {_PREDICTIONS},
curves AS (
    SELECT model, bank, count(*) AS n, stddev_samp(score) * pow(count(*), -0.2) AS h
    FROM scores GROUP BY model, bank HAVING count(DISTINCT score) > 1
),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point_no FROM curves JOIN spans USING (model))
),
heights AS (
    SELECT model, bank, point_no, x, n, lo, hi, avg(exp(-pow((x - score) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN scores USING (model, bank) GROUP BY ALL
)
SELECT model, bank, point_no::INT AS point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density,
    density * n * (hi - lo) / 30 AS scaled_count
FROM heights
"""

SCORE_SCATTER_GRID = f"""
WITH {shared.PREPARED}
SELECT bank, least(1 + floor(15 * (vader_score + 1) + 1e-9), 30)::INT AS vader_bin,
    least(1 + floor(15 * (distilbert_score + 1) + 1e-9), 30)::INT AS distilbert_bin, count(*) AS review_count
FROM banked WHERE abs(vader_score) <= 1 AND abs(distilbert_score) <= 1 GROUP BY ALL
"""

RATING_BOX_STATS = _box_stats_sql("rating")

SCORE_BOX_STATS = _box_stats_sql("vader_score")
