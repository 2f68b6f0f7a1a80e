"""DuckDB SQL equivalents of the queries in :mod:`starsift.queries.themes`."""

from starsift.queries import keywords_sql
from starsift.queries import shared_sql as shared

FINAL_REVIEWS = f"WITH {shared.CLEAN_TEXTS}, {shared.FINAL} SELECT * EXCLUDE (ingest_seq) FROM final"

FRESH_PAIN_POINTS = f"""
WITH {shared.CLEAN_TEXTS}, {shared.FINAL},
themed AS (SELECT * REPLACE ({shared.strip("bank")} AS bank) FROM final WHERE bank IS NOT NULL), {shared.THEME_RANKING}
SELECT * FROM board
"""

ASSIGN_BANK_THEMES = f"""
WITH {shared.RAW_TEXTS}, {shared.THEMES}
SELECT ingest_seq, bank, identified_theme, priority, matched_keyword FROM texts JOIN assigned USING (ingest_seq)
"""

THEMATIC_ANALYSIS = f"""
SELECT ingest_seq, bank, clean_text, identified_theme
FROM ({ASSIGN_BANK_THEMES}) JOIN ({keywords_sql.CLEAN_TEXT}) USING (ingest_seq)
"""

ASSIGN_REVIEW_IDS = f"""
WITH {shared.RAW}, {shared.VALID_REVIEWS} SELECT ingest_seq, row_number() OVER (ORDER BY ingest_seq) AS review_id FROM kept
"""

THEME_RULE_AUDIT = f"""
WITH {shared.RAW_TEXTS}, {shared.THEMES},
judged AS (
    SELECT bank, priority, keyword, priority > min(priority) OVER (PARTITION BY ingest_seq) AS shadowed,
        count(*) OVER (PARTITION BY ingest_seq, priority) AS rule_hits
    FROM hits
)
SELECT bank, priority, keyword, theme, count(shadowed) AS hit_count, count(*) FILTER (shadowed) AS shadowed_count,
    count(*) FILTER (NOT shadowed AND rule_hits = 1) AS sole_count
FROM rule_keywords LEFT JOIN judged USING (bank, priority, keyword) GROUP BY ALL
"""

THEME_OVERLAP = f"""
WITH {shared.RAW_TEXTS}, {shared.THEMES},
matches AS (
    SELECT *, count(*) OVER (PARTITION BY bank, priority) AS matched
    FROM (SELECT DISTINCT ingest_seq, bank, priority, theme FROM hits)
)
SELECT a.bank, a.priority AS priority_a, b.priority AS priority_b, a.theme AS theme_a, b.theme AS theme_b,
    a.matched AS count_a, b.matched AS count_b, count(*) AS both_count
FROM matches a JOIN matches b ON a.ingest_seq = b.ingest_seq AND a.priority < b.priority GROUP BY ALL
"""

THEME_DISTRIBUTION = f"""
WITH {shared.PREPARED}
SELECT bank, identified_theme, count(*) AS review_count FROM themed GROUP BY ALL
ORDER BY bank, review_count DESC, identified_theme
"""

TOP_THEMES = f"""
SELECT bank,
    CAST(row_number() OVER (PARTITION BY bank ORDER BY review_count DESC, identified_theme) AS INT) AS theme_rank,
    identified_theme, review_count
FROM ({THEME_DISTRIBUTION}) QUALIFY theme_rank <= 7
"""

THEME_SENTIMENT = f"""
WITH {shared.PREPARED}
SELECT bank, identified_theme, CASE WHEN abs(mean) <= 1e-12 THEN 0 ELSE mean END AS avg_vader_score,
    CASE WHEN avg_vader_score < 0 THEN 'pain_point' WHEN mean IS NOT NULL THEN 'driver' END AS kind
FROM (SELECT bank, identified_theme, avg(vader_score) AS mean FROM themed GROUP BY ALL)
"""

THEME_EVIDENCE = f"""
WITH {shared.PREPARED},
figures AS (
    SELECT bank, identified_theme, 'label' AS scope, vader_label, count(*) AS review_count, avg(vader_score) AS mean
    FROM themed WHERE vader_label IS NOT NULL GROUP BY ALL
    UNION ALL SELECT bank, identified_theme, 'theme', NULL, count(*), avg(vader_score) FROM themed GROUP BY ALL
)
SELECT * EXCLUDE (mean),
    100 * review_count / sum(review_count) OVER (PARTITION BY bank, scope, vader_label) AS share_pct,
    mean AS avg_vader_score
FROM figures
"""

DRIVERS_PAIN_POINTS = (
    f"WITH {shared.PREPARED}, {shared.THEME_RANKING} SELECT * FROM board"
)

THEME_EXAMPLE_REVIEWS = f"""
WITH {shared.PREPARED},
quotable AS (
    SELECT *, CASE WHEN vader_label = 'positive' THEN vader_score ELSE -vader_score END AS strength FROM themed
    WHERE review <> '' AND vader_score IS NOT NULL AND vader_label IN ('positive', 'negative')
    QUALIFY row_number() OVER (PARTITION BY bank, identified_theme, vader_label, review
        ORDER BY strength DESC, ingest_seq) = 1
)
SELECT bank, identified_theme, vader_label,
    CAST(row_number() OVER (PARTITION BY bank, identified_theme, vader_label ORDER BY strength DESC, ingest_seq) AS INT)
        AS example_rank,
    ingest_seq, review, vader_score
FROM quotable QUALIFY example_rank <= 3
"""

COMPLAINT_TREND = f"""
WITH {shared.PREPARED},
dated AS (SELECT * FROM themed WHERE review_date IS NOT NULL),
complaints AS (
    SELECT bank, identified_theme, year_month, count(*) AS n FROM dated WHERE vader_label = 'negative' GROUP BY ALL
),
earlier AS (SELECT * REPLACE (CAST(year_month + INTERVAL 3 MONTH AS DATE) AS year_month) FROM complaints)
SELECT bank, identified_theme, year_month, coalesce(complaints.n, 0) AS negative_count,
    coalesce(earlier.n, 0) AS earlier_count, 100 * (negative_count - earlier.n) / earlier.n AS change_pct
FROM (SELECT DISTINCT bank, identified_theme FROM complaints)
JOIN (SELECT DISTINCT bank, year_month FROM dated) USING (bank)
LEFT JOIN complaints USING (bank, identified_theme, year_month)
LEFT JOIN earlier USING (bank, identified_theme, year_month)
"""
