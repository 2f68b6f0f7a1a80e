"""Validation, key assignment and load status for banks and final-stage rows.

Parquet enforces no constraints, so the warehouse's key, range and length constraints are checked here before any
write. An invalid row is rejected with a reason and does not fail the load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift import schemas
from starsift.plans.bitsets import with_membership
from starsift.plans.ranking import with_row_numbers_by_key, with_row_numbers
from starsift.plans.sizing import broadcast_if_small

# Maps each rejection reason to its violation condition. As in SQL, nulls pass range and length checks.
ROW_CONSTRAINTS = {
    "missing_id": "review_id is null",
    "rating_range": "rating not between 1 and 5",
    "label_too_long": "length(distilbert_label) > 50",
    "theme_too_long": "length(identified_theme) > 100",
    "source_too_long": "length(source) > 50",
}

LOAD_STATUSES = (
    "inserted",
    "already_present",
    "unknown_bank",
    "invalid",
    "unconvertible",
)

# The non-string stored columns. A CSV row is rejected if any of these values cannot be cast.
TYPED_COLUMNS = ("review_id", "rating", "review_date", "distilbert_score")


def with_review_ids(reviews: DataFrame, start: int = 1) -> DataFrame:
    """Add a consecutive ``review_id`` to stored reviews in ``ingest_seq`` order, beginning at ``start``."""
    return with_row_numbers_by_key(reviews, "ingest_seq", "review_id", start)


def find_new_banks(registry: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the registered banks that are not stored yet."""
    return registry.join(
        broadcast_if_small(banks.select("bank_name")), "bank_name", "left_anti"
    )


def with_surrogate_keys(
    new_banks: DataFrame, banks: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Assign increasing surrogate keys, in registry order, to the output of :func:`find_new_banks`.

    New keys also exceed every ``bank_id`` referenced by a review, so a new bank never inherits orphaned reviews.
    """
    used_ids = banks.select("bank_id").union(reviews.select("bank_id"))
    max_id = used_ids.selectExpr("coalesce(max(bank_id), 0)").first()[0]
    return with_row_numbers(
        new_banks, ["list_order", "bank_name"], "bank_id", max_id + 1
    ).select(*schemas.BANKS.names)


def with_bank_ids(final: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``bank_id`` by exact match on the bank name, or null if there is no match."""
    bank_ids = banks.groupBy(F.col("bank_name").alias("bank")).agg(
        F.min("bank_id").alias("bank_id")
    )
    return final.join(broadcast_if_small(bank_ids), "bank", "left").select(
        *final.columns, "bank_id"
    )


def to_fact_rows(final: DataFrame, banks: DataFrame, *keep: str) -> DataFrame:
    """Map final-stage rows to the schema of the review fact table, using the classifier's sentiment."""
    renamed = with_bank_ids(final, banks).withColumns(
        {
            "review_text": F.col("review"),
            "sentiment_label": F.col("distilbert_label"),
            "sentiment_score": F.expr("nanvl(distilbert_score, double(null))"),
        }
    )
    return renamed.select(*keep, *schemas.REVIEWS.names)


def _with_registration(final: DataFrame, registry: DataFrame) -> DataFrame:
    registered_banks = registry.selectExpr("bank_name as bank", "true as registered")
    return final.join(broadcast_if_small(registered_banks), "bank", "left")


def _constraint_violation_reasons() -> list[Column]:
    """Return one column per constraint: the rejection reason if the row violates it, otherwise null."""
    conditions = {"unknown_bank": "registered is null", **ROW_CONSTRAINTS}
    return [
        F.expr(f"if({condition}, '{reason}', null)")
        for reason, condition in conditions.items()
    ]


def _with_rejection_reason(final: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``reason``: the first row-level constraint that the row violates, or null."""
    unconvertible = (
        [F.expr("if(bad_field is null, null, 'unconvertible')")]
        if "bad_field" in final.columns
        else []
    )
    reason = F.coalesce(*unconvertible, *_constraint_violation_reasons()).alias(
        "reason"
    )
    return _with_registration(final, registry).select(*final.columns, reason)


def _min_ingest_seq_per_id(df: DataFrame) -> DataFrame:
    return df.groupBy("review_id").agg(F.min("ingest_seq").alias("ingest_seq"))


def find_constraint_violations(final: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per constraint violation, with its ``reason``. Repeated ids are reported as ``duplicate_id``."""
    # Join first occurrences back on the unique ingest_seq, so a heavily duplicated id cannot skew the join.
    first_rows = _min_ingest_seq_per_id(final).selectExpr(
        "ingest_seq", "true as is_first"
    )
    flagged = _with_registration(final, registry).join(first_rows, "ingest_seq", "left")
    duplicate_reason = F.expr(
        "if(review_id is not null and is_first is null, 'duplicate_id', null)"
    )
    reasons = F.explode(
        F.array(*_constraint_violation_reasons(), duplicate_reason)
    ).alias("reason")
    return flagged.select(*final.columns, reasons).filter("reason is not null")


def get_first_valid_keys(final: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the lowest ``ingest_seq`` among the valid rows of each ``review_id``."""
    return _min_ingest_seq_per_id(
        _with_rejection_reason(final, registry).filter("reason is null")
    )


def _with_status(flagged: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` plus ``load_status`` and ``reason``, derived from the rejection reason and ``is_chosen``."""
    return flagged.selectExpr(
        *columns,
        "case when is_chosen then 'inserted' when reason is null then 'already_present'"
        " when reason in ('unknown_bank', 'unconvertible') then reason else 'invalid' end as load_status",
        "if(is_chosen, null, coalesce(reason, 'already_present')) as reason",
    )


def with_load_outcome(
    final: DataFrame, registry: DataFrame, insert_keys: DataFrame
) -> DataFrame:
    """Add ``load_status`` (one of ``LOAD_STATUSES``) and, for rows that are not inserted, a ``reason``.

    ``insert_keys`` holds the ``ingest_seq`` of the rows to insert. Any of its columns not in ``final`` are added too.
    """
    extra_columns = [name for name in insert_keys.columns if name not in final.columns]
    insert_flags = insert_keys.selectExpr(
        "ingest_seq", *extra_columns, "true as is_chosen"
    )
    flagged = _with_rejection_reason(final, registry).join(
        insert_flags, "ingest_seq", "left"
    )
    return _with_status(flagged, final.columns + extra_columns)


def with_load_status(
    final: DataFrame, registry: DataFrame, existing: DataFrame
) -> DataFrame:
    """Batch variant of :func:`with_load_outcome`: mark each id's first valid row as inserted unless the id exists.

    Rows to insert are selected using only their keys and flagged through a bitset, so review text is not shuffled.
    """
    insert_keys = get_first_valid_keys(final, registry).join(
        existing.select("review_id"), "review_id", "left_anti"
    )
    flagged = with_membership(
        _with_rejection_reason(final, registry), insert_keys, "ingest_seq", "is_chosen"
    )
    return _with_status(flagged, final.columns)


def load_audit(final: DataFrame, registry: DataFrame, existing: DataFrame) -> DataFrame:
    """Dry-run a load and return row counts per bank name and load status."""
    statuses = with_load_status(final, registry, existing)
    return statuses.groupBy("bank", "load_status").agg(F.count("*").alias("row_count"))
