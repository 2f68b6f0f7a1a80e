"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input schema. Null and duplicate ids
get no special handling, texts are never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import jaccard, mixing, quality, queries, secrets
from starsift.llm.plans import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens with a placeholder. No documents are dropped."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target."""
    return mixing.mix_documents(docs, queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into chunks packed into full windows that each match the source mix."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
