"""Streaming ingestion, cleaning and enrichment stages.

Jobs that deduplicate across batches look up each batch's keys in their own output table, rather than keeping them
in streaming state, which would grow unbounded on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.operators import cleaning, ingest
from starsift.operators.classifier import Classifier
from starsift.operators.scoring import with_sentiment
from starsift.operators.themes import with_themes
from starsift.operators.translation import translate_reviews
from starsift.plans.scratch import materialize
from starsift.plans.sizing import repartition_if_small
from starsift.sources import files
from starsift.sources.stored import KEY_BUCKETS, StoredTable
from starsift.streaming.arrivals import FileStreamSource, read_batches, write_batch


def entries_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of parsed reviews that :func:`ingest_payloads` maintains in ``output``."""
    return StoredTable(
        spark, files.join(output, "entries"), schemas.ENTRIES, ["entry_seq"]
    )


def quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of malformed entries that :func:`ingest_payloads` has quarantined in ``output``."""
    return StoredTable(
        spark, files.join(output, "unreadable"), schemas.STORE_PAYLOADS, ["entry_seq"]
    )


def ingest_payloads(
    spark: SparkSession, source: FileStreamSource, output: str, registry: DataFrame
) -> StreamingQuery:
    """Parse incoming app store payloads and write each entry once, however late a duplicate arrives."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        entries_df = materialize(
            ingest.deduplicate_entries(repartition_if_small(batch_df))
        )
        quarantine_table(spark, output).append_unseen(
            ingest.get_malformed_entries(entries_df)
        )
        entries_table(spark, output).append_unseen(
            ingest.enrich_with_app_metadata(entries_df, registry)
        )

    return source.start(
        source.read(spark, schemas.STORE_PAYLOADS), process_batch, output
    )


def _deduplicated_reviews_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        files.join(output, "first_copies"),
        schemas.DEDUPLICATED_REVIEWS,
        ["id"],
        buckets=KEY_BUCKETS,
    )


def read_clean_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the cleaned reviews that :func:`clean_reviews` maintains in ``output``."""
    return cleaning.drop_incomplete(_deduplicated_reviews_table(spark, output).read())


def clean_reviews(
    spark: SparkSession, source: FileStreamSource, output: str, translations: DataFrame
) -> StreamingQuery:
    """Clean a stream of raw reviews, keeping the row with the lowest ``ingest_seq`` per id even if it arrives late.

    The earliest row is stored even if incomplete, so later duplicates are still dropped; it is filtered out on read.
    """
    target_table = _deduplicated_reviews_table(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = target_table.rows_matching(batch_df).selectExpr(
            "id as known_id", "ingest_seq as known_seq"
        )
        deduped_df = cleaning.first_copies(batch_df, translations).join(
            existing_df, F.expr("id <=> known_id"), "left"
        )
        changes_df = materialize(
            deduped_df.filter("known_seq is null or ingest_seq < known_seq")
        )
        target_table.merge(changes_df, is_new=F.isnull("known_seq"))

    return source.start(source.read(spark, schemas.RAW), process_batch, output)


def read_enriched_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the reviews that :func:`enrich_reviews` has written to ``output``."""
    return read_batches(spark, files.join(output, "enriched"), schemas.ENRICHED)


def enrich_reviews(
    spark: SparkSession,
    source: FileStreamSource,
    output: str,
    translations: DataFrame,
    lexicon: DataFrame,
    classifier: Classifier,
    theme_rules: DataFrame,
) -> StreamingQuery:
    """Translate each complete raw review in the stream and add its sentiment and theme. Duplicate ids are kept."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        complete_df = cleaning.drop_incomplete(repartition_if_small(batch_df)).select(
            "ingest_seq", "bank", "review"
        )
        reviews_df = materialize(translate_reviews(complete_df, translations))
        enriched_df = with_sentiment(
            with_themes(reviews_df, theme_rules), lexicon, classifier
        ).withColumnsRenamed(
            {"distilbert_label": "model_label", "distilbert_score": "model_score"}
        )
        write_batch(
            enriched_df.select(*schemas.ENRICHED.names),
            files.join(output, "enriched"),
            batch_id,
        )

    return source.start(source.read(spark, schemas.RAW), process_batch, output)
