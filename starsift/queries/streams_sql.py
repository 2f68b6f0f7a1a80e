"""DuckDB SQL equivalents of the queries in :mod:`starsift.queries.streams`."""

from starsift.queries import shared_sql as shared
from starsift.queries import themes_sql, warehouse_sql

STREAM_INGEST_PAYLOADS = f"""
WITH {shared.ENTRIES} SELECT entry_seq, id, review, rating, review_time, bank, source FROM entries
"""

STREAM_CLEAN_REVIEWS = f"WITH {shared.CLEAN_TEXTS} SELECT * FROM texts"

STREAM_ENRICH_REVIEWS = f"""
WITH kept AS (SELECT * FROM raw_reviews WHERE review <> '' AND rating IS NOT NULL), {shared.TRANSLATED}, {shared.FINAL}
SELECT ingest_seq, bank, review, vader_score, vader_label, distilbert_label AS model_label,
    distilbert_score AS model_score, identified_theme
FROM final
"""

STREAM_LOAD_WAREHOUSE = warehouse_sql.LOAD_WAREHOUSE

STREAM_DAILY_ALERTS = f"""
WITH {shared.PREPARED}
SELECT bank, review_date, count(*) AS review_count, count(*) FILTER (vader_label = 'negative') AS negative_count,
    avg(vader_score) AS avg_vader_score, review_count >= 5 AND negative_count > review_count / 2 AS alert
FROM banked WHERE review_date IS NOT NULL GROUP BY bank, review_date
"""

STREAM_PAIN_POINTS = themes_sql.DRIVERS_PAIN_POINTS
