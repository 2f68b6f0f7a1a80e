"""DuckDB SQL fragments shared by the ``*_sql`` modules. Most are common table expressions (CTEs)."""


def lower(expr: str) -> str:
    """Build SQL to lowercase with full Unicode case mapping, which differs from DuckDB's for the dotted capital I."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def strip(expr: str) -> str:
    """Build SQL to trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def parsed_time(expr: str) -> str:
    """Build SQL to parse a string as a timestamp, returning NULL for invalid input."""
    pattern = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def label(score: str) -> str:
    """Build SQL to label a lexicon score as positive, negative or neutral."""
    return (
        f"CASE WHEN {score} >= 0.05 THEN 'positive' WHEN {score} <= -0.05 THEN 'negative'"
        f" WHEN {score} IS NOT NULL THEN 'neutral' END"
    )


SPACE = r"[\t-\r\x{85}\p{Z}]"
ETHIOPIC = r"coalesce(regexp_matches(review, '[\x{1200}-\x{137F}]'), false)"

# `entries`: valid JSON payloads, parsed into typed columns and tagged with bank and source.
ENTRIES = f"""
landed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM store_payloads
),
entry_fields AS (
    SELECT DISTINCT entry_seq, app_id, lang, country,
        CASE WHEN json_type(doc, '$.reviewId') = 'VARCHAR' THEN doc ->> '$.reviewId' END AS id,
        CASE WHEN json_type(doc, '$.content') = 'VARCHAR' THEN doc ->> '$.content' END AS review,
        CASE WHEN json_type(doc, '$.score') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.score' AS INT) END AS rating,
        CASE WHEN json_type(doc, '$.at') = 'VARCHAR' THEN doc ->> '$.at' END AS written
    FROM landed WHERE doc IS NOT NULL
),
owners AS (
    SELECT app_id, bank_name AS bank, list_order FROM bank_apps
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY list_order, bank_name) = 1
),
entries AS (
    SELECT entry_seq, app_id, lang, country, id, review, rating, {parsed_time("written")} AS review_time, bank,
        'Google Play' AS source, list_order
    FROM entry_fields LEFT JOIN owners USING (app_id)
),
requested AS (SELECT * FROM entries WHERE lang = 'en' AND country = 'et' AND bank IS NOT NULL)"""

NEWEST_FIRST = "review_time DESC NULLS LAST, id NULLS LAST, entry_seq"

RAW = "raw AS (SELECT * FROM raw_reviews)"

# `kept`: `raw` deduplicated by id, then filtered to rows with review text and a rating.
VALID_REVIEWS = """
firsts AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1),
kept AS (SELECT * FROM firsts WHERE review <> '' AND rating IS NOT NULL)"""

# `texts`: `kept` with translations applied and review dates parsed.
TRANSLATED = f"""
texts AS (
    SELECT ingest_seq, id,
        CASE WHEN {ETHIOPIC} AND translated_text <> '' THEN translated_text ELSE review END AS review,
        rating, CAST({parsed_time("review_time")} AS DATE) AS review_date, bank, source
    FROM kept LEFT JOIN translations ON review = source_text
)"""

RAW_TEXTS = "texts AS (SELECT * FROM raw_reviews)"
CLEAN_TEXTS = f"{RAW}, {VALID_REVIEWS}, {TRANSLATED}"


def _neighbour_adjustment_sql(distance: int, boost_weight: float) -> str:
    def lag_sql(column: str) -> str:
        return f"lag({column}, {distance}) OVER in_review"

    return f"""
    SELECT * REPLACE (
        CASE WHEN {lag_sql("token")} IS NULL OR {lag_sql("valence")} IS NOT NULL THEN score
        ELSE (score + CASE WHEN score < 0 THEN -1 ELSE 1 END * {boost_weight}
                * coalesce({lag_sql("boost")} + CASE WHEN {lag_sql("shouted")} THEN 0.733 ELSE 0 END, 0))
            * CASE WHEN {lag_sql("negates")} OR contains({lag_sql("token")}, 'n''t') THEN -0.74 ELSE 1 END
        END AS score)
    FROM context_{distance - 1} WINDOW in_review AS (PARTITION BY ingest_seq ORDER BY token_no)"""


# `opinion_words` and `lexicon_verdicts`: word-level and review-level lexicon sentiment for `texts`.
LEXICON = f"""
characters AS (
    SELECT ingest_seq, unnest(string_split(review, '')) AS ch, generate_subscripts(string_split(review, ''), 1) AS place
    FROM texts
),
spelled AS (
    SELECT ingest_seq, list_filter(
        regexp_split_to_array(string_agg(coalesce(' ' || emoji_text || ' ', ch), '' ORDER BY place), '{SPACE}+'),
        lambda piece: piece <> '') AS pieces
    FROM characters LEFT JOIN sentiment_lexicon ON ch = token GROUP BY ingest_seq
),
pieces AS (SELECT ingest_seq, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS token_no FROM spelled),
stripped AS (
    SELECT ingest_seq, token_no, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        {lower("CASE WHEN length(core) < 3 THEN piece ELSE core END")} AS token,
        regexp_matches(piece, '[A-Z]') AND NOT regexp_matches(piece, '[a-z]') AS capitals
    FROM pieces
),
marked AS (
    SELECT ingest_seq, token_no, token, valence, boost, negates,
        capitals AND NOT bool_and(capitals) OVER (PARTITION BY ingest_seq) AS shouted,
        min(CASE WHEN token = 'but' THEN token_no END) OVER (PARTITION BY ingest_seq) AS but_no
    FROM stripped LEFT JOIN sentiment_lexicon USING (token)
),
context_0 AS (SELECT *, valence + CASE WHEN shouted THEN 0.733 * sign(valence) ELSE 0 END AS score FROM marked),
context_1 AS ({_neighbour_adjustment_sql(1, 1.0)}),
context_2 AS ({_neighbour_adjustment_sql(2, 0.95)}),
context_3 AS ({_neighbour_adjustment_sql(3, 0.9)}),
opinion_words AS (
    SELECT ingest_seq, CAST(token_no AS INT) AS token_no, token,
        score * CASE WHEN token_no < but_no THEN 0.5 WHEN token_no > but_no THEN 1.5 ELSE 1 END AS score
    FROM context_3 WHERE valence IS NOT NULL AND boost IS NULL
),
emphasised AS (
    SELECT ingest_seq, length(regexp_replace(review, '[^?]', '', 'g')) AS questions,
        CASE WHEN abs(total) > 1e-9 THEN total + sign(total) * (
            0.292 * least(length(regexp_replace(review, '[^!]', '', 'g')), 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END)
        ELSE 0 END AS s
    FROM texts LEFT JOIN (SELECT ingest_seq, sum(score) AS total FROM opinion_words GROUP BY ALL) USING (ingest_seq)
),
lexicon_verdicts AS (
    SELECT ingest_seq, round(s / sqrt(s * s + 15), 4) + 0.0 AS vader_score, {label("vader_score")} AS vader_label
    FROM emphasised
)"""

# `model_verdicts`: linear classifier predictions for `texts`.
MODEL = f"""
model_inputs AS (SELECT ingest_seq, regexp_extract_all({lower("review")}, '[a-z0-9]+')[1:512] AS words FROM texts),
features AS (
    SELECT ingest_seq, '[bias]' AS feature FROM texts WHERE review IS NOT NULL
    UNION ALL SELECT ingest_seq, unnest(words) FROM model_inputs
    UNION ALL SELECT ingest_seq, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    FROM model_inputs
),
log_odds AS (
    SELECT ingest_seq, sum(coalesce(weight, 0)) AS z FROM features LEFT JOIN model_weights USING (feature) GROUP BY ALL
),
model_verdicts AS (
    SELECT ingest_seq, CASE WHEN z >= 0 THEN 'positive' WHEN z < 0 THEN 'negative' END AS model_label,
        CASE WHEN z >= 0 THEN 1 ELSE -1 END / (1 + exp(-abs(z))) AS model_score
    FROM texts LEFT JOIN log_odds USING (ingest_seq)
)"""

# `scored`: `texts` joined with the lexicon and model sentiment scores and labels.
SCORED = f"""{LEXICON}, {MODEL},
scored AS (
    SELECT ingest_seq, review, rating, review_date, bank, source, vader_score, vader_label,
        model_label AS distilbert_label, model_score AS distilbert_score
    FROM texts JOIN lexicon_verdicts USING (ingest_seq) JOIN model_verdicts USING (ingest_seq)
)"""

# `hits` and `assigned`: the keyword matches and assigned theme for each row of `texts`.
THEMES = f"""
rule_keywords AS (
    SELECT bank, priority, theme, keyword, min(place) AS place
    FROM (SELECT *, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS place FROM theme_rules)
    WHERE keyword IS NOT NULL GROUP BY ALL
),
lowered AS MATERIALIZED (SELECT ingest_seq, bank, {lower("review")} AS body FROM texts),
hits AS (
    SELECT ingest_seq, bank, priority, theme, keyword, place
    FROM lowered JOIN rule_keywords USING (bank) WHERE contains(body, keyword)
),
assigned AS (
    SELECT ingest_seq, coalesce(theme, 'Other') AS identified_theme, priority, keyword AS matched_keyword
    FROM texts LEFT JOIN (
        SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY priority, place) = 1
    ) USING (ingest_seq)
)"""

# `final`: the final stage, built from `texts` by adding review IDs, sentiment and themes.
FINAL = f"""{SCORED}, {THEMES},
final AS (
    SELECT row_number() OVER (ORDER BY ingest_seq) AS review_id, scored.*, identified_theme
    FROM scored JOIN assigned USING (ingest_seq)
)"""

# `prepared`: the final stage normalized for reporting. `banked` drops null banks; `themed` also drops null themes.
PREPARED = f"""
prepared AS (
    SELECT * REPLACE (
        {strip("bank")} AS bank,
        {lower(strip("vader_label"))} AS vader_label,
        {lower(strip("distilbert_label"))} AS distilbert_label,
        CASE WHEN isfinite(vader_score) THEN vader_score END AS vader_score,
        CASE WHEN isfinite(distilbert_score) THEN distilbert_score END AS distilbert_score),
        CAST(date_trunc('month', review_date) AS DATE) AS year_month
    FROM analyzed_reviews
),
banked AS (SELECT * FROM prepared WHERE bank IS NOT NULL),
themed AS (SELECT * FROM banked WHERE identified_theme IS NOT NULL)"""

# `board`: the top two themes in `themed` by review count, per bank and kind (driver or pain point).
THEME_RANKING = """
board AS (
    SELECT bank, kind,
        CAST(row_number() OVER (PARTITION BY bank, kind ORDER BY count(*) DESC, identified_theme) AS INT) AS theme_rank,
        identified_theme, count(*) AS review_count
    FROM themed JOIN (VALUES ('positive', 'driver'), ('negative', 'pain_point')) kinds(vader_label, kind)
        USING (vader_label)
    GROUP BY bank, kind, identified_theme QUALIFY theme_rank <= 2
)"""

KNOWN_BANK = "coalesce(bank IN (SELECT bank_name FROM bank_apps), false)"
VALID_ROW = """NOT coalesce(review_id IS NULL OR rating < 1 OR rating > 5 OR length(distilbert_label) > 50
    OR length(source) > 50 OR length(identified_theme) > 100, false)"""
