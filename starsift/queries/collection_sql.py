"""DuckDB reference SQL for :mod:`starsift.queries.collection`."""

from starsift.queries import shared_sql as shared

COLLECT_REVIEWS = f"""
WITH {shared.ENTRIES},
newest AS (SELECT * FROM requested QUALIFY row_number() OVER (PARTITION BY bank ORDER BY {shared.NEWEST_FIRST}) <= 600)
SELECT row_number() OVER (ORDER BY list_order, {shared.NEWEST_FIRST}) AS ingest_seq,
    id, review, rating, review_time, bank, source
FROM newest
"""

INGEST_PAYLOADS = f"WITH {shared.ENTRIES} SELECT * EXCLUDE (list_order) FROM entries"

NEWEST_PER_APP = f"""
WITH {shared.ENTRIES}
SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY {shared.NEWEST_FIRST}) AS INT) AS recency_rank,
    entry_seq, id, review, rating, review_time
FROM requested QUALIFY recency_rank <= 600
"""

FEED_AUDIT = f"""
WITH {shared.ENTRIES},
fates AS (
    SELECT app_id, fetched_at,
        CASE WHEN row_number() OVER (PARTITION BY entry_seq) > 1 THEN 'redelivered' WHEN doc IS NULL THEN 'unreadable'
            WHEN lang = 'en' AND country = 'et' THEN 'usable' ELSE 'other locale' END AS fate
    FROM landed
    UNION ALL SELECT app_id, NULL, NULL FROM bank_apps
)
SELECT app_id, coalesce(app_id IN (SELECT app_id FROM bank_apps), false) AS registered, count(fate) AS landed_rows,
    count(*) FILTER (fate = 'redelivered') AS redelivered_rows,
    count(*) FILTER (fate = 'unreadable') AS unreadable_rows,
    count(*) FILTER (fate = 'other locale') AS other_locale_rows, count(*) FILTER (fate = 'usable') AS usable_rows,
    max(fetched_at) AS last_fetched_at
FROM fates GROUP BY app_id
"""

UPSERT_EDITED_REVIEWS = f"""
WITH {shared.ENTRIES}
SELECT id, entry_seq, bank, review, rating, review_time,
    first_value(entry_seq) OVER by_arrival AS first_entry_seq, first_value(rating) OVER by_arrival AS first_rating
FROM entries WHERE id IS NOT NULL
WINDOW by_arrival AS (PARTITION BY id ORDER BY entry_seq)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY review_time DESC NULLS LAST, entry_seq DESC) = 1
"""
