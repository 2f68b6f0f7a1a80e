"""Tests for the shared query plan helpers against plain Python reference results."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.plans import quantiles, ranking, scratch, sizing
from starsift.plans.bitsets import with_membership
from starsift.plans.parallel import run_concurrently
from tests.support import assert_rows, executed_plan, collect_rows

ITEMS_SCHEMA = schemas.columns(
    ingest_seq=schemas.LONG, group=schemas.STRING, value=schemas.DOUBLE
)


@pytest.fixture
def items():
    """Return rows with sparse sequence numbers, a skewed group key, a null group and many tied values."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [
        (
            seq,
            rng.choice(groups),
            rng.choice([0.0, round(rng.random(), 1), rng.random()]),
        )
        for seq in rng.sample(range(-(2**60), 2**60), 900)
    ] + [(0, "single", 7.0), (1, "pair", 1.0), (2, "pair", 2.0)]


def test_first_per_key(frame, items):
    expected = {
        group: (seq, group, value) for seq, group, value in sorted(items, reverse=True)
    }
    assert_rows(
        ranking.first_per_key(frame(ITEMS_SCHEMA, items).repartition(5), "group"),
        list(expected.values()),
    )


@pytest.mark.parametrize("threshold", ["1000", "10"])
def test_top_per_group_with_and_without_salting(frame, items, settings, threshold):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_df = ranking.top_per_group(
        frame(ITEMS_SCHEMA, items),
        ["group"],
        [F.desc("value"), "ingest_seq"],
        25,
        "place",
    )
    sorted_rows = sorted(items, key=lambda row: (-row[2], row[0]))
    groups = [
        [row for row in sorted_rows if row[1] == name][:25]
        for name in {row[1] for row in items}
    ]
    assert_rows(
        top_df, [(*row, rank) for group in groups for rank, row in enumerate(group, 1)]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    frame, items, partitions
):
    numbered_df = ranking.with_row_numbers(
        frame(ITEMS_SCHEMA, items).repartition(partitions), ["ingest_seq"], "number", 10
    )
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(items), 10)],
    )


def test_exact_quantiles_match_numpy(frame, items):
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    counts_df = (
        frame(ITEMS_SCHEMA, items)
        .dropna()
        .groupBy("group", "value")
        .agg(F.count("*").alias("frequency"))
    )
    frequencies = quantiles.range_partition_frequencies(counts_df, ["group"])
    expected = [
        (
            name,
            *map(
                float,
                np.quantile(
                    [row[2] for row in items if row[1] == name],
                    list(probabilities.values()),
                ),
            ),
        )
        for name in ("hot", "a", "b", "single", "pair")
    ]
    assert frequencies.filter("group = 'hot'").select("range_no").distinct().count() > 1
    assert_rows(
        quantiles.exact_quantiles(frequencies, ["group"], probabilities), expected
    )


@pytest.mark.parametrize(
    "hint", [sizing.broadcast_if_small, sizing.broadcast_if_measured_small]
)
def test_lookup_above_threshold_is_not_broadcast(spark, frame, items, settings, hint):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = spark.range(3).toDF("ingest_seq")
    lookup = frame(ITEMS_SCHEMA, items)
    assert "BroadcastHashJoin" in executed_plan(facts.join(hint(lookup), "ingest_seq"))
    settings({sizing.BROADCAST_SETTING: "1000"})
    joined_df = facts.join(hint(lookup), "ingest_seq")
    assert "Broadcast" not in executed_plan(joined_df)
    assert_rows(joined_df, items[-3:])


def test_broadcast_threshold_applies_to_uncompressed_size(spark, frame, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            sizing.BROADCAST_SETTING: "100000",
        }
    )
    for row_count, should_broadcast in ((50, True), (500, False)):
        lookup = sizing.broadcast_if_small(
            frame(ITEMS_SCHEMA, [(0, "x" * 1_000, 0.0)] * row_count)
        )
        assert (
            "Broadcast"
            in executed_plan(
                spark.range(3).toDF("ingest_seq").join(lookup, "ingest_seq")
            )
        ) == should_broadcast


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(5))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert (
        df._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .get()
        .startswith(checkpoint_dir)
    )
    assert scratch.create_scratch_dir(spark, "test").startswith(checkpoint_dir)
    assert collect_rows(df) == [(i,) for i in range(5)]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_concurrent_actions_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(
    "limit", [sizing.DEFAULT_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_bitset_membership_is_exact(frame, settings, limit):
    settings(
        {
            sizing.BROADCAST_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    keys = [*range(-130, 130), -(2**63), 2**63 - 2, 2**63 - 1]
    members = {-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1, 5000}
    keys_df, members_df = (
        frame(ITEMS_SCHEMA, [{"ingest_seq": key} for key in (*values, None)])
        for values in (keys, members)
    )
    flagged_df = with_membership(keys_df, members_df, "ingest_seq", "chosen")
    assert_rows(
        collect_rows(flagged_df, "ingest_seq", "chosen"),
        [(key, key in members) for key in (*keys, None)],
    )
