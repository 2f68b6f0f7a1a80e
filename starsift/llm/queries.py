"""Queries that run the training-data operators on the tables in a data directory, each taking ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    embeddings,
    entities,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    repeats,
    secrets,
    spans,
    urls,
)
from starsift.llm.tokens import tokenizer_path
from starsift.plans.sizing import repartition_if_small
from starsift.sources import files
from starsift.sources.tables import table_path

MIXTURE = mixing.Mixture(weights=(5, 2, 1), volume=1.5, max_epochs=2)

SITE_RULES = (
    urls.SiteRule("allow", "com"),
    urls.SiteRule("block", "example.com", "/en/"),
    urls.SiteRule("allow", "www.example.com", "/en/"),
    urls.SiteRule("block", "net", "/es/"),
    urls.SiteRule("block", "net", "/fr/"),
)

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
WINDOW = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so it runs on all cores rather than in one task."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (
        repartition_if_small(docs)
        if files.is_file(spark, table_path(data_dir, "documents"))
        else docs
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token windows and return the pieces with their token IDs and a checksum of the IDs."""
    # The tokenizer is a local file, regardless of the cluster's default file system.
    pieces = packing.pack_documents(
        docs, f"file:{tokenizer_path(TOKENIZER)}", END_OF_DOCUMENT, WINDOW
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 150% of the corpus, at most 2 epochs per source."""
    return mixing.mixing_plan(documents(spark, data_dir), MIXTURE)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and tokens in each document."""
    findings = secrets.scan_secrets(documents(spark, data_dir))
    return findings.select(
        "doc_id",
        *spans.summarize_spans(
            F.col("spans"), [rule.kind for rule in secrets.BASE_RULES]
        ),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using site rules, falling back to the words in its URL."""
    return urls.judge_urls(
        spark.read.parquet(table_path(data_dir, "pages")), SITE_RULES
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95 and select one to keep per cluster."""
    return embeddings.embedding_classes(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.95
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result. ``base_failed`` flags too-short or mostly repetitive text."""
    return quality.evaluate_quality(documents(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) as base_failed",
        "kept",
        "array_join(failed_rules, ',') as failed_rules",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.jaccard_components(
        documents(spark, data_dir), width=3, threshold=0.9
    )


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes; return removal counts and a hash of each remaining text."""
    return repeats.remove_repeats(
        documents(spark, data_dir), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into windows that each match the corpus's source mix, and return each piece's position."""
    return packed_pieces(documents(spark, data_dir)).drop("ids")


def sanitize_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, or terms that would give it away."""
    findings = pii.sanitise(documents(spark, data_dir))
    return findings.select(
        "doc_id",
        *spans.summarize_spans(
            F.col("spans"), [detector.kind for detector in entities.DETECTORS]
        ),
    )
