"""Translate Ethiopic-script reviews to English using saved translations and a caller-supplied service."""

import logging
import time
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_ethiopic, has_text
from starsift.plans.scratch import materialize
from starsift.plans.sizing import broadcast_if_small, build_lookup

# Called once per task. Returns a function that translates Ethiopic text to English and may raise.
TranslatorFactory = Callable[[], Callable[[str], str | None]]

# After this many consecutive texts raise, retries and backoff are disabled until a call succeeds.
MAX_CONSECUTIVE_ERRORS = 50


def _get_saved_translations(translations: DataFrame) -> DataFrame:
    """Return saved translations keyed by ``review``, with a ``translation_status`` of translated or failed."""
    status = (
        F.when(has_text("translated_text"), "translated")
        .otherwise("failed")
        .alias("translation_status")
    )
    return translations.select(
        F.col("source_text").alias("review"), "translated_text", status
    )


def _with_translation_status(
    text_counts: DataFrame, translations: DataFrame
) -> DataFrame:
    """Add ``translation_status`` to the texts, which must be pre-aggregated to avoid skew on the join key."""
    joined = text_counts.join(
        broadcast_if_small(_get_saved_translations(translations)), "review", "left"
    )
    return joined.fillna({"translation_status": "missing"})


def translate_reviews(reviews: DataFrame, translations: DataFrame) -> DataFrame:
    """Replace each Ethiopic ``review`` with its saved translation, if it has a usable one.

    Adds ``translation_status``: translated, failed or missing, and null for other reviews. If the translations are
    small enough to broadcast, the reviews are scanned once; otherwise, only Ethiopic reviews are shuffled for the join.
    """
    is_ethiopic = has_ethiopic("review")
    lookup = build_lookup(
        _get_saved_translations(translations).withColumnRenamed("review", "_asked")
    )
    keyed_reviews = reviews.withColumn("_asked", F.when(is_ethiopic, F.col("review")))
    if lookup.is_broadcast:
        joined = lookup.join_to(keyed_reviews, ["_asked"], ["ingest_seq"])
    else:
        joined = lookup.join_to(
            materialize(keyed_reviews.where(is_ethiopic)), ["_asked"], ["ingest_seq"]
        )
        joined = joined.unionByName(
            reviews.where(~is_ethiopic), allowMissingColumns=True
        )
    updated_cols = {
        "review": F.expr(
            "if(translation_status = 'translated', translated_text, review)"
        ),
        "translation_status": F.expr(
            "if(_asked is null, null, coalesce(translation_status, 'missing'))"
        ),
    }
    return joined.withColumns(updated_cols).select(
        *reviews.columns, "translation_status"
    )


def translation_audit(reviews: DataFrame, translations: DataFrame) -> DataFrame:
    """Count total and Ethiopic rows per bank, with the Ethiopic rows broken down by translation status."""
    text_counts = reviews.groupBy(
        "bank", F.when(has_ethiopic("review"), F.col("review")).alias("review")
    ).count()

    def count_ethiopic_rows(condition: str, prefix: str):
        return F.expr(
            f"sum(if(review is not null and {condition}, count, 0)) as {prefix}_rows"
        )

    status_counts = [
        count_ethiopic_rows(f"translation_status = '{status}'", status)
        for status in ("translated", "failed", "missing")
    ]
    totals = [
        F.sum("count").alias("total_rows"),
        count_ethiopic_rows("true", "ethiopic"),
    ]
    return (
        _with_translation_status(text_counts, translations)
        .groupBy("bank")
        .agg(*totals, *status_counts)
    )


def translation_backlog(reviews: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each distinct Ethiopic text without a usable translation, with the reason and affected row count."""
    text_counts = (
        reviews.where(has_ethiopic("review"))
        .groupBy("review")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingest_seq").alias("first_ingest_seq"),
        )
    )
    backlog = _with_translation_status(text_counts, translations).where(
        "translation_status != 'translated'"
    )
    return backlog.selectExpr(
        "review as source_text",
        "translation_status as reason",
        "row_count",
        "first_ingest_seq",
    )


def fetch_translations(
    texts: DataFrame,
    translator_factory: TranslatorFactory,
    attempts: int = 1,
    pause: float = 1.0,
) -> DataFrame:
    """Send every ``source_text`` to the translation service and add its ``translated_text``.

    Retries use exponential backoff starting at ``pause`` seconds. Failures are logged, and a text whose attempts all
    fail gets a null translation and is flagged ``raised``. ``down`` flags a task's last row if the task ended with
    at least ``MAX_CONSECUTIVE_ERRORS`` such texts in a row.
    """

    def translate_with_retry(
        translate: Callable[[str], str | None], text: str, max_attempts: int
    ) -> tuple[str | None, bool]:
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            try:
                return translate(text), False
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "translation attempt %d failed: %r", attempt + 1, error
                )
        return None, True

    def translate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        translate, consecutive_errors = None, 0
        for batch, next_batch in pairwise(chain(batches, [None])):
            translate = translate or translator_factory()
            rows = []
            for text in batch["source_text"]:
                translation, raised = translate_with_retry(
                    translate,
                    text,
                    attempts if consecutive_errors < MAX_CONSECUTIVE_ERRORS else 1,
                )
                consecutive_errors = consecutive_errors + 1 if raised else 0
                is_last = next_batch is None and len(rows) == len(batch) - 1
                rows.append(
                    (
                        text,
                        translation,
                        raised,
                        is_last and consecutive_errors >= MAX_CONSECUTIVE_ERRORS,
                    )
                )
            yield pd.DataFrame(
                rows, columns=["source_text", "translated_text", "raised", "down"]
            )

    schema = "source_text string, translated_text string, raised boolean, down boolean"
    return texts.select("source_text").mapInPandas(translate_partition, schema)
