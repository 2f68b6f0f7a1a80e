"""DuckDB reference SQL for :mod:`starsift.queries.cleaning`."""

from starsift.queries import shared_sql as shared

_DAY = f"CAST({shared.parsed_time('review_time')} AS DATE)"

_TRANSLATION_LOOKUP = f"""
looked_up AS (
    SELECT *, CASE WHEN NOT {shared.ETHIOPIC} THEN NULL WHEN translated_text <> '' THEN 'translated'
        WHEN source_text IS NULL THEN 'missing' ELSE 'failed' END AS status
    FROM raw_reviews LEFT JOIN translations ON review = source_text
)"""

CLEAN_REVIEWS = f"WITH {shared.CLEAN_TEXTS} SELECT * EXCLUDE (id) FROM texts"

DEDUP_REVIEWS = f"WITH {shared.RAW}, {shared.VALID_REVIEWS} SELECT * FROM firsts"

DROP_INCOMPLETE = "SELECT * FROM raw_reviews WHERE review <> '' AND rating IS NOT NULL"

NORMALIZE_DATES = f"SELECT ingest_seq, {_DAY} AS review_date FROM raw_reviews"

DETECT_ETHIOPIC = (
    f"SELECT ingest_seq, {shared.ETHIOPIC} AS is_ethiopic FROM raw_reviews"
)

TRANSLATE_REVIEWS = f"""
WITH {_TRANSLATION_LOOKUP}
SELECT ingest_seq, CASE WHEN status = 'translated' THEN translated_text ELSE review END AS review,
    status AS translation_status
FROM looked_up
"""

TRANSLATION_AUDIT = f"""
WITH {_TRANSLATION_LOOKUP}
SELECT bank, count(*) AS total_rows, count(status) AS ethiopic_rows,
    count(*) FILTER (status = 'translated') AS translated_rows, count(*) FILTER (status = 'failed') AS failed_rows,
    count(*) FILTER (status = 'missing') AS missing_rows
FROM looked_up GROUP BY bank
"""

TRANSLATION_BACKLOG = f"""
WITH {_TRANSLATION_LOOKUP}
SELECT review AS source_text, status AS reason, count(*) AS row_count, min(ingest_seq) AS first_ingest_seq
FROM looked_up WHERE status <> 'translated' GROUP BY review, status
"""

STAGE_CSV_ROUNDTRIP = """
SELECT ingest_seq, nullif(id, '') AS id, nullif(review, '') AS review, rating, nullif(review_time, '') AS review_time,
    nullif(bank, '') AS bank, nullif(source, '') AS source
FROM raw_reviews
"""

EXPORT_PER_BANK = f"""
WITH {shared.CLEAN_TEXTS}
SELECT replace({shared.lower("bank")}, ' ', '_') AS bank_slug, count(*) AS review_count,
    count(DISTINCT bank) AS bank_count, CAST(sum(length(review)) AS BIGINT) AS text_chars,
    min(review_date) AS first_date, max(review_date) AS last_date
FROM texts WHERE bank <> '' GROUP BY ALL
"""

CLEANING_AUDIT = f"""
WITH {shared.RAW}, {shared.VALID_REVIEWS}
SELECT (SELECT count(*) FROM raw) AS original_rows,
    (SELECT count(*) FROM raw) - (SELECT count(*) FROM firsts) AS duplicate_rows,
    (SELECT count(*) FROM firsts) - (SELECT count(*) FROM kept) AS incomplete_rows,
    (SELECT count(*) FROM kept) AS final_rows
"""

RATING_DISTRIBUTION = f"""
WITH {shared.RAW}, {shared.VALID_REVIEWS}
SELECT rating, count(*) AS review_count FROM kept GROUP BY rating
ORDER BY rating
"""

BANK_COVERAGE = f"""
WITH {shared.RAW}, {shared.VALID_REVIEWS},
names AS (SELECT bank FROM kept WHERE bank IS NOT NULL UNION SELECT bank_name FROM bank_apps)
SELECT bank, bank IN (SELECT bank_name FROM bank_apps) AS registered, count(ingest_seq) AS review_count,
    count(ingest_seq) >= 400 AS meets_minimum, count(ingest_seq) FILTER ({_DAY} IS NULL) AS undated_count,
    min({_DAY}) AS first_date, max({_DAY}) AS last_date
FROM names LEFT JOIN kept USING (bank) GROUP BY bank
"""

DATASET_PROFILE = f"""
SELECT 'raw' AS stage, count(*) AS row_count, 7 AS column_count, count(DISTINCT bank) AS bank_count,
    min({_DAY}) AS first_date, max({_DAY}) AS last_date
FROM raw_reviews
UNION ALL SELECT 'final', count(*), 12, count(DISTINCT bank), min(review_date), max(review_date) FROM analyzed_reviews
"""

DISTINCT_BANKS = "SELECT DISTINCT bank FROM analyzed_reviews WHERE bank IS NOT NULL"

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS null_count FROM raw_reviews WHERE coalesce({name}::VARCHAR, '') = ''"
    for name in ("id", "review", "rating", "review_time", "bank", "source")
)

DUPLICATE_ID_COUNT = """
WITH ids AS (SELECT count(*) AS copies, count(DISTINCT (review, rating)) AS contents FROM raw_reviews GROUP BY id)
SELECT CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_ids,
    count(*) FILTER (contents > 1) AS differing_ids, coalesce(max(copies), 0) AS max_copies
FROM ids
"""

VALUE_COUNTS = """
SELECT column_name, column_value, count(*) AS row_count
FROM analyzed_reviews UNPIVOT (column_value FOR column_name IN (bank, vader_label, distilbert_label, identified_theme))
GROUP BY ALL
ORDER BY column_name, row_count DESC, column_value
"""
