"""DuckDB SQL equivalents of the queries in :mod:`starsift.queries.sentiment`."""

from starsift.queries import shared_sql as shared

SCORE_REVIEWS = f"WITH {shared.CLEAN_TEXTS}, {shared.SCORED} SELECT * FROM scored"

LEXICON_WORD_SCORES = (
    f"WITH {shared.RAW_TEXTS}, {shared.LEXICON} SELECT * FROM opinion_words"
)

LEXICON_SENTIMENT = (
    f"WITH {shared.RAW_TEXTS}, {shared.LEXICON} SELECT * FROM lexicon_verdicts"
)

LABEL_SENTIMENT = f"""
WITH {shared.PREPARED}
SELECT ingest_seq, vader_score, {shared.label("vader_score")} AS vader_label FROM prepared
"""

MODEL_SENTIMENT = (
    f"WITH {shared.RAW_TEXTS}, {shared.MODEL} SELECT * FROM model_verdicts"
)
