"""DuckDB SQL equivalents of the queries in :mod:`starsift.queries.keywords`."""

from starsift.queries import shared_sql as shared

# CTEs over `texts`: `tokens` has one row per token, and `words` has one row per content word.
_WORDS = f"""
token_lists AS (
    SELECT ingest_seq, bank, flatten([
        CASE WHEN run IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna') THEN [run[1:3], run[4:]] ELSE [run] END
        FOR run IN regexp_extract_all({shared.lower("review")}, '[a-z]+')]) AS tokens
    FROM texts
),
tokens AS (
    SELECT ingest_seq, bank, place, token, coalesce(lemma, token) AS word,
        length(token) >= 3 AND NOT coalesce(is_stop, false) AS is_content
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM token_lists)
    LEFT JOIN word_forms USING (token)
),
words AS (SELECT ingest_seq, bank, place, word FROM tokens WHERE is_content AND bank IS NOT NULL)"""


def _concat_tokens_sql(
    token_col: str, condition: str, text_alias: str, count_alias: str
) -> str:
    return f"""
WITH {shared.RAW_TEXTS}, {_WORDS}
SELECT ingest_seq, coalesce(string_agg({token_col}, ' ' ORDER BY place), '') AS {text_alias},
    CAST(count(place) AS INT) AS {count_alias}
FROM texts LEFT JOIN (SELECT * FROM tokens WHERE {condition}) USING (ingest_seq) GROUP BY ingest_seq
"""


TOKENIZE_REVIEWS = _concat_tokens_sql("token", "true", "tokens", "token_count")
REMOVE_STOPWORDS = _concat_tokens_sql("token", "is_content", "tokens", "token_count")
LEMMATIZE_TOKENS = _concat_tokens_sql("word", "true", "lemmas", "token_count")
CLEAN_TEXT = _concat_tokens_sql("word", "is_content", "clean_text", "word_count")

_WEIGHTS = f"""{shared.RAW_TEXTS}, {_WORDS},
remaining AS (
    SELECT *, lead(word) OVER (PARTITION BY ingest_seq ORDER BY place) AS next_word FROM words
    WHERE length(word) > 1 AND word NOT IN (SELECT token FROM word_forms WHERE is_keyword_stop)
),
term_counts AS (
    SELECT ingest_seq, bank, term, count(*) AS term_count
    FROM (SELECT ingest_seq, bank, unnest([word, word || ' ' || next_word]) AS term FROM remaining)
    WHERE term IS NOT NULL GROUP BY ALL
),
vocabulary AS (
    SELECT bank, term, count(*) AS df FROM term_counts GROUP BY bank, term
    QUALIFY row_number() OVER (PARTITION BY bank ORDER BY sum(term_count) DESC, term) <= 200
),
unscaled AS (
    SELECT *, term_count * (ln((1 + n) / (1 + df)) + 1) AS w
    FROM term_counts JOIN vocabulary USING (bank, term)
    JOIN (SELECT bank, count(*) AS n FROM texts GROUP BY bank) USING (bank)
),
weights AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY ingest_seq)) AS weight FROM unscaled)"""

TFIDF_VECTORS = f"WITH {_WEIGHTS} SELECT ingest_seq, bank, term, term_count::INT AS term_count, weight FROM weights"

TFIDF_KEYWORDS = f"""
WITH {_WEIGHTS},
scores AS (SELECT bank, term, sum(weight) / n AS score FROM weights GROUP BY bank, term, n)
SELECT bank, CAST(row_number() OVER (PARTITION BY bank ORDER BY round(score, 9) DESC, term) AS INT) AS term_rank,
    term, score
FROM scores QUALIFY term_rank <= 30
"""

NOUN_KEYWORDS = f"""
WITH nouns AS (
    SELECT bank, coalesce({shared.lower("lemma")}, token) AS noun, count(*) AS noun_count
    FROM (SELECT bank, unnest(regexp_extract_all({shared.lower("review")}, '[a-z]+')) AS token FROM raw_reviews)
    JOIN word_forms USING (token)
    WHERE bank IS NOT NULL AND length(token) >= 3 AND pos IN ('NOUN', 'PROPN') AND NOT is_stop GROUP BY ALL
)
SELECT bank, CAST(row_number() OVER (PARTITION BY bank ORDER BY noun_count DESC, noun) AS INT) AS noun_rank,
    noun, noun_count
FROM nouns QUALIFY noun_rank <= 30
"""

KEYWORD_CLUSTERS = f"""
WITH RECURSIVE {shared.RAW_TEXTS}, {_WORDS},
keywords AS (
    SELECT bank, word, count(DISTINCT ingest_seq) AS review_count FROM words GROUP BY bank, word
    QUALIFY row_number() OVER (PARTITION BY bank ORDER BY review_count DESC, word) <= 200
),
held AS (SELECT DISTINCT ingest_seq, bank, word, review_count FROM words JOIN keywords USING (bank, word)),
links AS (
    SELECT a.bank, a.word, b.word AS other FROM held a JOIN held b USING (ingest_seq)
    GROUP BY a.bank, a.word, b.word, a.review_count, b.review_count
    HAVING count(*) >= 3 AND 10 * count(*) >= a.review_count + b.review_count - count(*)
),
reached(bank, keyword, word) AS (
    SELECT bank, word, word FROM keywords
    UNION SELECT bank, keyword, other FROM reached JOIN links USING (bank, word)
)
SELECT k.bank, keyword, review_count, min(r.word) AS cluster_name, CAST(count(*) AS INT) AS cluster_size
FROM reached r JOIN keywords k ON k.bank = r.bank AND k.word = r.keyword GROUP BY ALL
"""

_ITERATIONS = ",".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT bank, other AS word, 0.15 + 0.85 * sum(score * share) AS score
    FROM shares JOIN scores_{iteration} USING (bank, word) GROUP BY bank, other
)""" for iteration in range(20))

KEYWORD_CENTRALITY = f"""
WITH {shared.RAW_TEXTS}, {_WORDS},
neighbours AS (
    SELECT bank, word, lead(word) OVER (PARTITION BY ingest_seq ORDER BY place) AS other
    FROM words QUALIFY word <> other
),
shares AS MATERIALIZED (
    SELECT bank, word, other, count(*) / sum(count(*)) OVER (PARTITION BY bank, word) AS share
    FROM (SELECT bank, word, other FROM neighbours UNION ALL SELECT bank, other, word FROM neighbours)
    GROUP BY bank, word, other
),
scores_0 AS (SELECT DISTINCT bank, word, 1::DOUBLE AS score FROM shares), {_ITERATIONS}
SELECT bank, CAST(row_number() OVER (PARTITION BY bank ORDER BY round(score, 9) DESC, word) AS INT) AS word_rank,
    word, score
FROM scores_20 QUALIFY word_rank <= 30
"""

THEME_TOP_WORDS = f"""
WITH {shared.PREPARED}, texts AS (SELECT * FROM themed), {_WORDS},
counts AS (
    SELECT bank, identified_theme, word, count(DISTINCT ingest_seq) AS review_count
    FROM words JOIN texts USING (ingest_seq, bank) GROUP BY ALL
)
SELECT bank, identified_theme,
    CAST(row_number() OVER (PARTITION BY bank, identified_theme ORDER BY review_count DESC, word) AS INT) AS word_rank,
    word, review_count
FROM counts QUALIFY word_rank <= 15
"""
