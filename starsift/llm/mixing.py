"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum assigns each document an interval as long as its expected number of copies. All
intervals are shifted by one random offset, and a document is sampled once for every integer in its interval. Its copy
count is therefore the expected count rounded up or down. Because documents are sorted by size, each source deviates
from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.evaluation import collection_literal
from starsift.llm.plans import hash_range, stored, with_exclusive_prefix_sum
from starsift.llm.texts import nest_rows, text_or_empty, word_count
from starsift.plans.ranking import with_row_numbers
from starsift.plans.sizing import broadcast_if_small, join_lookup

# Decimal sums are exact, so a document's sampling interval does not depend on partitioning.
_COPIES_TYPE = "decimal(28, 12)"


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words each source contributes.

    ``weights`` maps sources to weights. Use None as the key for the null source; omitted sources get weight 0. A plain
    sequence is assigned round-robin to the sources in code-point order, null last. The total budget is ``volume`` times
    the corpus word count, split by weight. Each source is capped at ``max_epochs`` times its own word count, and the
    excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and no negative weight, volume or number of epochs"
            )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = collection_literal(
            {name: weight for name, weight in weights.items() if name is not None},
            "map<string, double>",
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_row_numbers(
        sources, [F.col("source").asc_nulls_last()], "place", start=0
    )
    weight = collection_literal(list(weights), "array<double>")[
        (F.col("place") % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", weight).drop("place")


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increase the words per unit of weight until no more sources hit their cap. Only sums are collected to the driver.
    """
    max_words = F.col("source_size") * float(mixture.max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight.cast(_COPIES_TYPE))),
        ).first()
        remaining_words = mixture.volume * (total_words or 0) - mixture.max_epochs * (
            capped_words or 0
        )
        if (
            not uncapped_weight
            or remaining_words / float(uncapped_weight) <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = remaining_words / float(uncapped_weight)


def _sample(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id, source, size, content``."""
    # Join keys must not be null. The prefix keeps named sources from colliding with the null source.
    source_key = F.coalesce(F.concat(F.lit(":"), "source"), F.lit(""))
    sort_hash = F.xxhash64(F.lit(mixture.seed), "doc_id", "content")
    doc_sizes = stored(
        doc_sizes.withColumns({"line": source_key, "lot": sort_hash}), "sizes"
    )
    sources = doc_sizes.groupBy("line", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_targets(
        stored(_with_weights(sources, mixture.weights), "sources"), mixture
    )
    rates = sources.select(
        "line",
        "source_size",
        "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
        .cast(_COPIES_TYPE)
        .alias("expected"),
        (F.pmod(F.xxhash64(F.lit(mixture.seed), "line"), F.lit(10**12)) / 1e12)
        .cast(_COPIES_TYPE)
        .alias("shift"),
    )
    with_rates = join_lookup(
        doc_sizes.withColumn("lots", hash_range(doc_sizes, "lot")),
        rates,
        ["line"],
        ["lot"],
        "inner",
    )
    with_offsets = with_exclusive_prefix_sum(
        with_rates, "line", ["size", "lots"], ["lot", "doc_id"], "expected", "before"
    )
    return with_offsets.withColumn(
        "copies",
        F.expr("int(floor(shift + before + expected) - floor(shift + before))"),
    )


def _identity_columns() -> dict:
    """Return the composite key that identifies a document even if ids repeat. Rows sharing it are interchangeable."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "source": F.col("source").cast("string"),
        "content": F.xxhash64(F.col("text").cast("string")),
    }


def _build_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return _sample(
        nest_rows(docs, **_identity_columns(), size=word_count(text_or_empty())).drop(
            "row"
        ),
        mixture,
    )


def mixing_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each row; sizes are in words.

    The result depends only on the rows and the seed. The null source is treated like any other. Null and empty texts
    have size 0, and a source without words contributes nothing. Rows with null or duplicate ids are sampled separately,
    and ties in size are broken randomly. Other columns are ignored, and empty input produces empty output. No text is
    shuffled.
    """
    return _build_plan(docs, mixture).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row as many times as :func:`mixing_plan` samples it, preserving all columns including ``doc_id``.

    Rows with the same id, source and text are all emitted as copies of one representative row.
    """
    key = F.struct(*(value.alias(name) for name, value in _identity_columns().items()))
    copy_counts = _build_plan(docs, mixture).groupBy(
        F.struct(*_identity_columns()).alias("key")
    )
    copy_counts = copy_counts.agg(
        F.sum("copies").alias("copies"), (F.count("*") > 1).alias("repeated")
    ).filter("copies > 0")
    copy_counts = stored(copy_counts, "copies")
    rows = nest_rows(docs, key=key)
    sampled = rows.join(broadcast_if_small(copy_counts.filter("not repeated")), "key")
    if not copy_counts.filter("repeated").isEmpty():
        sampled = rows.dropDuplicates(["key"]).join(copy_counts, "key")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
