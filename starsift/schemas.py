"""Explicit schemas for every table and stage. Types are never inferred from files.

``ingest_seq`` is a row's unique sequence number within its stage. It defines row order and is the key used to
aggregate token-level results back to reviews.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_REVIEW_FIELDS = dict(
    review=STRING, rating=INT, review_date=DATE, bank=STRING, source=STRING
)
_SENTIMENT_FIELDS = dict(
    vader_score=DOUBLE,
    vader_label=STRING,
    distilbert_label=STRING,
    distilbert_score=DOUBLE,
)

# Pipeline stages, in processing order.
STORE_PAYLOADS = columns(
    entry_seq=LONG,
    app_id=STRING,
    lang=STRING,
    country=STRING,
    fetched_at=TIMESTAMP_NTZ,
    payload=STRING,
)
RAW = columns(
    ingest_seq=LONG,
    id=STRING,
    review=STRING,
    rating=INT,
    review_time=STRING,
    bank=STRING,
    source=STRING,
)
CLEAN = columns(ingest_seq=LONG, **_REVIEW_FIELDS)
SCORED = columns(ingest_seq=LONG, **_REVIEW_FIELDS, **_SENTIMENT_FIELDS)
FINAL = columns(
    review_id=LONG, **_REVIEW_FIELDS, **_SENTIMENT_FIELDS, identified_theme=STRING
)
ANALYZED = columns(
    ingest_seq=LONG,
    review_id=LONG,
    **_REVIEW_FIELDS,
    **_SENTIMENT_FIELDS,
    identified_theme=STRING
)

# Tables maintained by incremental and streaming jobs.
ENTRIES = columns(
    entry_seq=LONG,
    id=STRING,
    review=STRING,
    rating=INT,
    review_time=TIMESTAMP_NTZ,
    bank=STRING,
    source=STRING,
)
CURRENT_VERSIONS = columns(
    id=STRING,
    entry_seq=LONG,
    bank=STRING,
    review=STRING,
    rating=INT,
    review_time=TIMESTAMP_NTZ,
    first_entry_seq=LONG,
    first_rating=INT,
)
DEDUPLICATED_REVIEWS = columns(ingest_seq=LONG, id=STRING, **_REVIEW_FIELDS)
ENRICHED = columns(
    ingest_seq=LONG,
    bank=STRING,
    review=STRING,
    vader_score=DOUBLE,
    vader_label=STRING,
    model_label=STRING,
    model_score=DOUBLE,
    identified_theme=STRING,
)
SEEN_IDS = columns(id=STRING)
DELIVERED = columns(
    ingest_seq=LONG,
    review_id=LONG,
    store_id=STRING,
    **_REVIEW_FIELDS,
    **_SENTIMENT_FIELDS,
    identified_theme=STRING
)
LOADED_IDS = columns(review_id=LONG, ingest_seq=LONG)
DAILY_SENTIMENT = columns(
    bank=STRING,
    review_date=DATE,
    review_count=LONG,
    negative_count=LONG,
    avg_vader_score=DOUBLE,
    alert=BOOLEAN,
)
THEME_RANKING = columns(
    bank=STRING, kind=STRING, theme_rank=INT, identified_theme=STRING, review_count=LONG
)

# Warehouse tables.
BANKS = columns(bank_id=LONG, bank_name=STRING, app_id=STRING)
REVIEWS = columns(
    review_id=LONG,
    bank_id=LONG,
    review_text=STRING,
    rating=INT,
    review_date=DATE,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
    identified_theme=STRING,
    source=STRING,
)

# Reference data supplied by the caller.
BANK_APPS = columns(bank_name=STRING, app_id=STRING, short_name=STRING, list_order=LONG)
TRANSLATIONS = columns(source_text=STRING, translated_text=STRING)
THEME_RULES = columns(
    bank=STRING, priority=INT, theme=STRING, keywords=ArrayType(STRING)
)
SENTIMENT_LEXICON = columns(
    token=STRING, valence=DOUBLE, boost=DOUBLE, negates=BOOLEAN, emoji_text=STRING
)
WORD_FORMS = columns(
    token=STRING, lemma=STRING, pos=STRING, is_stop=BOOLEAN, is_keyword_stop=BOOLEAN
)
MODEL_WEIGHTS = columns(feature=STRING, weight=DOUBLE)

# Tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "store_payloads": STORE_PAYLOADS,
    "raw_reviews": RAW,
    "analyzed_reviews": ANALYZED,
    "banks": BANKS,
    "reviews": REVIEWS,
    "bank_apps": BANK_APPS,
    "translations": TRANSLATIONS,
    "theme_rules": THEME_RULES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "word_forms": WORD_FORMS,
    "model_weights": MODEL_WEIGHTS,
}
