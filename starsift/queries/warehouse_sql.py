"""DuckDB SQL equivalents of the queries in :mod:`starsift.queries.warehouse`."""

from starsift.queries import shared_sql as shared
from starsift.queries import warehouse

_FACT_VALUES = """review AS review_text, rating, review_date, distilbert_label AS sentiment_label,
    CASE WHEN NOT isnan(distilbert_score) THEN distilbert_score END AS sentiment_score, identified_theme, source"""

_ACCEPTED = f"""
accepted AS (
    SELECT * FROM analyzed_reviews WHERE {shared.KNOWN_BANK} AND {shared.VALID_ROW}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1
)"""

_MEAN_SCORE = """CAST(round(CAST(avg(sentiment_score) FILTER (isfinite(sentiment_score)) AS DECIMAL(38, 12)), 4)
    AS DOUBLE) AS avg_sentiment_score"""


def _ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build a SQL expression for a non-negative ratio, rounded half up using integer arithmetic."""
    return f"(2 * {scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / {scale}"


LOAD_WAREHOUSE = f"""
WITH {_ACCEPTED}
SELECT review_id, bank_name, reviews.* EXCLUDE (review_id, bank_id) FROM reviews LEFT JOIN banks USING (bank_id)
UNION ALL SELECT review_id, bank, {_FACT_VALUES} FROM accepted ANTI JOIN reviews USING (review_id)
"""

REBUILD_WAREHOUSE = f"""
WITH {_ACCEPTED}
SELECT row_number() OVER (ORDER BY list_order, bank_name) AS bank_id, bank_name, app_id,
    count(review_id) AS review_count, min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM bank_apps LEFT JOIN accepted ON bank = bank_name GROUP BY list_order, bank_name, app_id
"""

LOAD_BANKS = """
SELECT bank_name, bank_id, app_id, false AS is_new FROM banks
UNION ALL
SELECT bank_name, (SELECT coalesce(max(bank_id), 0) FROM banks) + row_number() OVER (ORDER BY list_order, bank_name),
    app_id, true
FROM bank_apps ANTI JOIN banks USING (bank_name)
"""

RESOLVE_BANK_IDS = """
SELECT ingest_seq, bank, (SELECT min(bank_id) FROM banks WHERE bank_name = bank) AS bank_id FROM analyzed_reviews
"""

PROJECT_FACT = f"""
SELECT ingest_seq, review_id, bank_id, {_FACT_VALUES} FROM analyzed_reviews JOIN ({RESOLVE_BANK_IDS}) USING (ingest_seq)
"""

VALIDATE_CONSTRAINTS = f"""
WITH checked AS (
    SELECT ingest_seq, review_id, NOT {shared.KNOWN_BANK} AS unknown_bank, review_id IS NULL AS missing_id,
        review_id IS NOT NULL AND ingest_seq > min(ingest_seq) OVER (PARTITION BY review_id) AS duplicate_id,
        rating < 1 OR rating > 5 AS rating_range, length(distilbert_label) > 50 AS label_too_long,
        length(identified_theme) > 100 AS theme_too_long, length(source) > 50 AS source_too_long
    FROM analyzed_reviews
)
SELECT ingest_seq, reason, review_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (ingest_seq, review_id)) INTO NAME reason VALUE broken) WHERE broken
"""

LOAD_AUDIT = f"""
WITH {_ACCEPTED}
SELECT bank, CASE WHEN NOT {shared.KNOWN_BANK} THEN 'unknown_bank' WHEN NOT ({shared.VALID_ROW}) THEN 'invalid'
        WHEN ingest_seq IN (SELECT ingest_seq FROM accepted ANTI JOIN reviews USING (review_id)) THEN 'inserted'
        ELSE 'already_present' END AS load_status,
    count(*) AS row_count
FROM analyzed_reviews GROUP BY bank, load_status
"""

CASCADE_DELETE = """
SELECT review_id, bank_id, bank_name, rating, review_date FROM reviews LEFT JOIN banks USING (bank_id)
WHERE bank_name IS NULL OR bank_name IN (SELECT bank_name FROM bank_apps)
"""

RETHEME_WAREHOUSE = f"""
WITH texts AS (
    SELECT review_id AS ingest_seq, bank_id, bank_name AS bank, review_text AS review, identified_theme AS old_theme
    FROM reviews LEFT JOIN banks USING (bank_id)
), {shared.THEMES}
SELECT ingest_seq AS review_id, bank_id, old_theme, identified_theme AS new_theme
FROM texts JOIN assigned USING (ingest_seq) WHERE old_theme IS DISTINCT FROM identified_theme
"""

JDBC_ROUNDTRIP = """
SELECT review_id, bank_id, bank_name, review_text, rating, review_date, sentiment_label,
    CASE WHEN isfinite(sentiment_score) THEN sentiment_score END AS sentiment_score, identified_theme, source
FROM reviews LEFT JOIN banks USING (bank_id)
"""

RUN_SQL = f"SELECT * FROM ({warehouse.LOW_RATINGS_BY_THEME})"

VERIFY_WAREHOUSE = f"""
SELECT bank_name, count(review_id) AS total_reviews, {_ratio("sum(rating)", "count(rating)", 100)} AS avg_rating,
    {_ratio("100 * count(*) FILTER (sentiment_label = 'positive')", "count(review_id)", 10)} AS pct_positive,
    {_ratio("100 * count(*) FILTER (sentiment_label = 'negative')", "count(review_id)", 10)} AS pct_negative,
    {_MEAN_SCORE},
    6 * count(review_id) - count(review_text) - count(rating) - count(review_date) - count(sentiment_label)
        - count(sentiment_score) - count(identified_theme) AS null_values
FROM banks LEFT JOIN reviews USING (bank_id) GROUP BY bank_name
"""

WH_REVIEW_COUNTS = """
SELECT bank_name, count(review_id) AS total_reviews FROM banks LEFT JOIN reviews USING (bank_id) GROUP BY bank_name
ORDER BY total_reviews DESC, bank_name
"""

WH_RATING_STATS = f"""
SELECT bank_name, {_ratio("sum(rating)", "count(rating)", 100)} AS avg_rating, min(rating) AS min_rating,
    max(rating) AS max_rating
FROM banks LEFT JOIN reviews USING (bank_id) GROUP BY bank_name
ORDER BY avg_rating DESC NULLS FIRST, bank_name
"""

WH_SENTIMENT_MIX = f"""
SELECT bank_name, sentiment_label, count(*) AS count,
    {_ratio("100 * count(*)", "sum(count(*)) OVER (PARTITION BY bank_name)", 10)} AS percentage
FROM banks JOIN reviews USING (bank_id) GROUP BY bank_name, sentiment_label
ORDER BY bank_name, count DESC, sentiment_label NULLS FIRST
"""

WH_THEME_COUNTS = """
SELECT bank_name, identified_theme, count(*) AS count FROM banks JOIN reviews USING (bank_id) GROUP BY ALL
ORDER BY bank_name, count DESC, identified_theme NULLS FIRST
"""

WH_NULL_CHECK = """
SELECT count(*) - count(review_text) AS null_review_text, count(*) - count(rating) AS null_rating,
    count(*) - count(sentiment_label) AS null_sentiment_label,
    count(*) - count(sentiment_score) AS null_sentiment_score,
    count(*) - count(identified_theme) AS null_theme, count(*) - count(review_date) AS null_review_date
FROM reviews
"""

WH_SENTIMENT_SCORE = f"""
SELECT bank_name, {_MEAN_SCORE} FROM banks JOIN reviews USING (bank_id) GROUP BY bank_name
ORDER BY avg_sentiment_score DESC NULLS FIRST, bank_name
"""

WH_RATING_COUNTS = """
SELECT bank_name, rating, count(*) AS count FROM banks JOIN reviews USING (bank_id) GROUP BY ALL
ORDER BY bank_name, rating NULLS LAST
"""

RATING_BANK_PIVOT = """
WITH counts AS (
    SELECT rating, bank_name, count(*) AS review_count FROM banks JOIN reviews USING (bank_id)
    WHERE rating IS NOT NULL GROUP BY ALL
),
cells AS (SELECT DISTINCT unnest((SELECT list(DISTINCT rating) FROM counts)) AS rating, bank_name FROM counts)
SELECT * FROM cells LEFT JOIN counts USING (rating, bank_name)
"""

WH_RECENT_COMPLAINTS = """
SELECT review_id, bank_name, review_date, rating, identified_theme, sentiment_score, review_text
FROM reviews JOIN banks USING (bank_id)
WHERE sentiment_label = 'negative' AND review_date >= (SELECT max(review_date) - 29 FROM reviews)
"""

VALIDATE_BANKS = """
WITH findings AS (
    SELECT bank_name, 'name_too_long' AS finding, true AS is_violation
    FROM (SELECT bank_name FROM banks UNION SELECT bank_name FROM bank_apps) WHERE length(bank_name) > 255
    UNION SELECT bank_name, 'app_id_too_long', true FROM banks WHERE length(app_id) > 255
    UNION SELECT bank_name, 'app_id_too_long', true FROM bank_apps WHERE length(app_id) > 255
    UNION SELECT bank_name, 'duplicate_name', true FROM banks GROUP BY bank_name HAVING count(*) > 1
    UNION SELECT bank_name, 'not_stored', false FROM bank_apps ANTI JOIN banks USING (bank_name)
    UNION SELECT bank_name, 'not_registered', false FROM banks ANTI JOIN bank_apps USING (bank_name)
    UNION SELECT bank_name, 'app_id_differs', false FROM banks JOIN bank_apps USING (bank_name)
    WHERE banks.app_id <> bank_apps.app_id
)
SELECT *, (SELECT count(*) FROM reviews JOIN banks b USING (bank_id) WHERE b.bank_name = f.bank_name) AS review_count
FROM findings f
"""

BACKFILL_SENTIMENT = f"""
WITH judged AS (
    SELECT *, CASE WHEN {shared.lower(shared.strip("sentiment_label"))} IN ('positive', 'negative')
        AND isfinite(sentiment_score) THEN 'kept' WHEN review_text IS NULL THEN 'no_text' ELSE 'rescored' END AS outcome
    FROM reviews
),
texts AS (SELECT review_id AS ingest_seq, review_text AS review FROM judged WHERE outcome = 'rescored'), {shared.MODEL}
SELECT judged.* REPLACE (
    coalesce(model_label, sentiment_label) AS sentiment_label, coalesce(model_score, sentiment_score) AS sentiment_score
)
FROM judged LEFT JOIN model_verdicts ON ingest_seq = review_id
"""
