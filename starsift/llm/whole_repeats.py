"""Extend repeats found within short text chunks to maximal repeats across the whole corpus.

A long repeat is first detected as a chain of overlapping fragments. Fragments whose occurrences have the same relative
offsets are merged, and the result is extended in both directions while all its occurrences match. Both steps use
partial aggregation before the shuffle, so no task ever holds all occurrences of a repeat.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import let
from starsift.llm.plans import stored
from starsift.llm.spans import binary_search_max
from starsift.plans.sizing import broadcast_if_small, join_lookup

# Initial number of context bytes compared on each side, and the multiplier applied whenever they all match.
_INITIAL_CONTEXT_BYTES = 32
_GROWTH_FACTOR = 16


def with_interval_groups(intervals: DataFrame, key: str) -> DataFrame:
    """Add ``run``, a per-key group id shared by ``start, end`` intervals that transitively overlap or are adjacent."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    return flagged.withColumn("run", F.count_if("opens").over(window)).drop("opens")


def _first_occurrence() -> Column:
    return F.min(F.struct("fingerprint", "start"))


def _merge_chains(fragments: DataFrame) -> DataFrame:
    """Return the occurrences of each chain's first fragment, with the length of the whole chain."""
    origins = stored(
        fragments.groupBy("repeat_id").agg(
            _first_occurrence()["start"].alias("origin")
        ),
        "origins",
    )
    layout_signature = "struct(count(*), bit_xor(xxhash64(fingerprint, shift)), bit_xor(xxhash64(shift, fingerprint)))"
    layouts = (
        join_lookup(
            fragments, origins, ["repeat_id"], ["fingerprint", "start"], "inner"
        )
        .withColumn("shift", F.expr("start - origin"))
        .groupBy(
            "repeat_id",
            F.col("origin").alias("start"),
            F.expr("origin + length as end"),
        )
        .agg(F.expr(layout_signature).alias("layout"))
    )
    chains = with_interval_groups(layouts, "layout").groupBy("layout", "run")
    chains = chains.agg(
        F.expr("min_by(repeat_id, start) as repeat_id"),
        F.expr("max(end) - min(start) as length"),
    )
    chains = stored(chains.select("repeat_id", "length"), "chains")
    return join_lookup(
        fragments.drop("length"),
        chains,
        ["repeat_id"],
        ["fingerprint", "start"],
        "inner",
    )


def _common_prefix_bytes(side: str) -> Column:
    """Return the common prefix length, in bytes, of a group's hex strings. Only the min and max need comparing."""
    min_hex, max_hex = F.min(side), F.max(side)
    max_bytes = (F.length(min_hex) / 2).cast("int")
    return binary_search_max(
        max_bytes, lambda n: F.left(min_hex, 2 * n) == F.left(max_hex, 2 * n)
    ).alias(side)


def _common_context_lengths(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Count the bytes ``before`` and ``after`` each repeat that all its occurrences share, up to ``context_bytes``."""

    def with_context(content: Column, span: Column) -> Column:
        before_length = F.least(span.start, F.lit(context_bytes))
        before = F.reverse(
            F.hex(F.substring(content, span.start - before_length + 1, before_length))
        )
        after = F.hex(
            F.substring(content, span.start + span.length + 1, F.lit(context_bytes))
        )
        return span.withField("before", before).withField("after", after)

    spans = F.collect_list(F.struct("repeat_id", "start", "length")).alias("places")
    contexts = let(
        F.col("content"),
        lambda content: F.transform("places", lambda span: with_context(content, span)),
    )
    return (
        texts.join(occurrences.groupBy("fingerprint").agg(spans), "fingerprint")
        .select("fingerprint", F.inline(contexts))
        .groupBy("repeat_id", "length")
        .agg(
            _first_occurrence().alias("first"),
            _common_prefix_bytes("before"),
            _common_prefix_bytes("after"),
        )
    )


def extend_to_maximal_repeats(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend fragments to maximal repeats. Both have the columns ``repeat_id, length, fingerprint, start``.

    ``fragments`` must be materialized and include every occurrence. ``texts`` holds each ``fingerprint`` with its
    binary ``content`` and may contain duplicates.
    """
    occurrences = pending = stored(_merge_chains(fragments), "stitched")
    fingerprints = broadcast_if_small(occurrences.select("fingerprint").distinct())
    texts = stored(
        texts.dropDuplicates(["fingerprint"]).join(
            fingerprints, "fingerprint", "left_semi"
        ),
        "holders",
    )
    completed = []
    context_bytes = _INITIAL_CONTEXT_BYTES
    while not completed or not pending.isEmpty():
        extensions = stored(
            _common_context_lengths(pending, texts, context_bytes), "margins"
        )
        at_limit = F.greatest("before", "after") == context_bytes
        completed.append(extensions.filter(~at_limit))
        pending_ids = extensions.filter(at_limit).select("repeat_id")
        pending = stored(
            join_lookup(
                pending, pending_ids, ["repeat_id"], ["fingerprint", "start"], "inner"
            ),
            "growing",
        )
        context_bytes *= _GROWTH_FACTOR

    # Deduplicate: several chains extend to the same repeat if a more frequent substring lies between them.
    repeats = reduce(DataFrame.union, completed).groupBy(
        F.expr(
            "xxhash64(first.fingerprint, first.start - before, before + length + after) as whole_id"
        ),
        F.expr("before + length + after as length"),
    )
    repeats = repeats.agg(F.min(F.struct("repeat_id", "before")).alias("chain")).select(
        "whole_id", "length", "chain.*"
    )
    return join_lookup(
        occurrences.drop("length"),
        stored(repeats, "grown"),
        ["repeat_id"],
        ["fingerprint", "start"],
        "inner",
    ).selectExpr(
        "whole_id as repeat_id", "length", "fingerprint", "start - before as start"
    )
