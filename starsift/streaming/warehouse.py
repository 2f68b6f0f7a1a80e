"""Streaming loads into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.jobs.warehouse import load_banks, skipped_path
from starsift.operators import loading
from starsift.operators.warehouse_reports import with_bank_names
from starsift.plans.parallel import run_concurrently
from starsift.plans.scratch import materialize
from starsift.sources import files
from starsift.sources.stored import StoredTable
from starsift.sources.warehouse import Warehouse
from starsift.streaming.arrivals import FileStreamSource, has_batch, write_batch


def _get_superseded_reviews(updates_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the stored reviews that ``updates_df`` will replace, formatted as skipped rows."""
    previous_seq_df = updates_df.selectExpr("review_id", "noted_seq as ingest_seq")
    existing_df = with_bank_names(
        warehouse.reviews.rows_matching(previous_seq_df), warehouse.banks.read()
    )
    return existing_df.join(previous_seq_df, "review_id").selectExpr(
        *(
            "ingest_seq",
            "review_id",
            "review_text as review",
            "rating",
            "review_date",
            "bank_name as bank",
            "source",
        ),
        *(
            "sentiment_label as distilbert_label",
            "sentiment_score as distilbert_score",
            "identified_theme",
        ),
        *("'already_present' as load_status", "'displaced' as reason"),
    )


def load_reviews(
    warehouse: Warehouse, source: FileStreamSource, output: str, registry: DataFrame
) -> StreamingQuery:
    """Load a stream of analyzed reviews, keeping the valid row with the lowest ``ingest_seq`` per new review id.

    A ledger in ``output`` records each id this job has loaded and its ``ingest_seq``. Only those reviews can be
    replaced when an earlier row arrives late. The ledger is written before the reviews, so a replayed batch finds its
    own entries and writes the same rows again. Rows that are not loaded go to the skipped output with a reason, as do
    superseded reviews, limited to the columns the warehouse retained.
    """
    spark = warehouse.spark
    warehouse.create_tables()
    load_banks(warehouse, registry)
    ledger = StoredTable(
        spark, files.join(output, "loaded_ids"), schemas.LOADED_IDS, ["review_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = materialize(loading.get_first_valid_keys(batch_df, registry))
        existing_df, ledger_df = run_concurrently(
            spark,
            lambda: warehouse.reviews.rows_matching(candidates_df).selectExpr(
                "review_id", "true as is_stored"
            ),
            lambda: ledger.rows_matching(candidates_df).selectExpr(
                "review_id", "ingest_seq as noted_seq"
            ),
        )
        keys_to_load_df = (
            candidates_df.join(existing_df, "review_id", "left")
            .join(ledger_df, "review_id", "left")
            .filter("is_stored is null or ingest_seq <= noted_seq")
        )
        outcomes_df = materialize(
            loading.with_load_outcome(batch_df, registry, keys_to_load_df)
        )
        accepted_df = outcomes_df.filter("reason is null")
        # On replay the superseded rows may already be gone, so keep the skipped output from the first attempt.
        if not has_batch(spark, skipped_path(output), batch_id):
            skipped_df = outcomes_df.filter("reason is not null").drop(
                "is_stored", "noted_seq"
            )
            updates_df = accepted_df.filter("ingest_seq < noted_seq")
            if not updates_df.isEmpty():
                skipped_df = skipped_df.unionByName(
                    _get_superseded_reviews(updates_df, warehouse),
                    allowMissingColumns=True,
                )
            write_batch(skipped_df, skipped_path(output), batch_id)
        ledger.merge(accepted_df, is_new=F.isnull("noted_seq"))
        facts_df = loading.to_fact_rows(
            accepted_df, warehouse.banks.read(), "is_stored"
        )
        warehouse.reviews.merge(facts_df, is_new=F.isnull("is_stored"))

    return source.start(
        source.read(spark, schemas.ANALYZED, loading.TYPED_COLUMNS),
        process_batch,
        output,
    )
