"""DuckDB reference SQL for :mod:`starsift.queries.end_to_end`."""

from starsift.queries import shared_sql as shared

END_TO_END_RUN = f"""
WITH {shared.ENTRIES},
raw AS (
    SELECT row_number() OVER (ORDER BY list_order, {shared.NEWEST_FIRST}) AS ingest_seq,
        id, review, rating, review_time::VARCHAR AS review_time, bank, source
    FROM requested
), {shared.VALID_REVIEWS}, {shared.TRANSLATED}, {shared.FINAL}
SELECT bank, identified_theme, count(*) AS review_count, count(*) FILTER ({shared.VALID_ROW}) AS loaded_count,
    count(*) FILTER (vader_label = 'positive') AS positive_count,
    count(*) FILTER (vader_label = 'negative') AS negative_count, min(review_id) AS first_review_id,
    avg(vader_score) AS avg_vader_score, avg(distilbert_score) AS avg_distilbert_score
FROM final GROUP BY bank, identified_theme
"""

INCREMENTAL_RUN = f"""
WITH {shared.CLEAN_TEXTS}, {shared.FINAL}
SELECT review_id, NULL::VARCHAR AS store_id, bank_name, reviews.* EXCLUDE (review_id, bank_id)
FROM reviews LEFT JOIN banks USING (bank_id)
UNION ALL
SELECT review_id + (SELECT coalesce(max(review_id), 0) FROM reviews), id, bank, review, rating, review_date,
    distilbert_label, distilbert_score, identified_theme, source
FROM final JOIN (SELECT ingest_seq, id FROM raw_reviews) USING (ingest_seq)
WHERE {shared.KNOWN_BANK} AND {shared.VALID_ROW}
"""

PUBLISH_STAGES = f"""
WITH {shared.CLEAN_TEXTS}, {shared.FINAL},
numbered AS (SELECT *, review_id AS row_no, strftime(review_date, '%Y-%m-%d') AS date FROM final),
stages AS (
    SELECT 'raw' AS stage, row_number() OVER (ORDER BY ingest_seq) AS row_no, id, review, rating, review_time AS date,
        bank, source
    FROM raw_reviews
    UNION ALL BY NAME SELECT 'clean' AS stage, row_no, review, rating, date, bank, source FROM numbered
    UNION ALL BY NAME
    SELECT 'scored' AS stage, * EXCLUDE (review_id, identified_theme), vader_label = distilbert_label AS labels_agree
    FROM numbered
    UNION ALL BY NAME SELECT 'final' AS stage, * FROM numbered
)
SELECT stage, row_no, review_id, nullif(id, '') AS id, nullif(review, '') AS review, rating, nullif(date, '') AS date,
    nullif(bank, '') AS bank, nullif(source, '') AS source, vader_score, vader_label, distilbert_label,
    distilbert_score, labels_agree, nullif(identified_theme, '') AS identified_theme
FROM stages
"""
