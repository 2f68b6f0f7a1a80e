"""Aggregate token rows per review without a shuffle.

After exploding a review and joining its tokens to broadcast tables, its rows are still contiguous in one partition.
Spark cannot know that and would shuffle to group them; this module reduces them in place, one Arrow batch at a time.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Takes the rows of complete reviews and the offset of each review's first row.
GroupReducer = Callable[[pa.Table, np.ndarray], pa.Table]


def _reduce_contiguous_groups(
    batches: Iterator[pa.RecordBatch], reducer: GroupReducer
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        keys = rows["ingest_seq"].to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        if len(starts) > 1:
            yield from reducer(
                rows[: starts[-1]], starts[:-1]
            ).combine_chunks().to_batches()
        pending = rows[starts[-1] :].to_batches()
    if pending:
        yield from reducer(
            pa.Table.from_batches(pending), np.zeros(1, np.int64)
        ).combine_chunks().to_batches()


def reduce_by_review(
    rows: DataFrame, reducer: GroupReducer, schema: StructType | str, side_by_side: bool
) -> DataFrame:
    """Apply ``reducer`` to the rows of each ``ingest_seq``.

    Set ``side_by_side`` if each review's rows are already contiguous in one partition; otherwise they are
    repartitioned and sorted first.
    """
    if not side_by_side:
        rows = rows.repartition("ingest_seq").sortWithinPartitions("ingest_seq")
    return rows.mapInArrow(
        lambda batches: _reduce_contiguous_groups(batches, reducer), schema
    )


def _sum_parts(rows: pa.Table, starts: np.ndarray) -> pa.Table:
    totals = np.add.reduceat(rows["part"].fill_null(0).to_numpy(), starts)
    return pa.table({"kept": pc.list_flatten(rows["kept"]), "total": totals})


def sum_per_review(
    reviews: DataFrame, tokens: DataFrame, keep_cols: Sequence[str], side_by_side: bool
) -> DataFrame:
    """Sum ``part`` over each review's tokens as ``total``, retaining ``keep_cols``, which ``tokens`` must include.

    Every review must have one token row whose ``position`` is 0 or null. If the review text is not kept, the sums are
    pre-aggregated and shuffled. If it is kept, contiguous tokens (``side_by_side``) are reduced without a shuffle;
    otherwise the reviews are joined to the sums.
    """
    derived_cols = [
        F.max(name).alias(name) for name in keep_cols if name not in reviews.columns
    ]
    total = F.expr("coalesce(sum(part), 0D) as total")
    if "review" not in keep_cols:
        return tokens.groupBy(
            *(name for name in keep_cols if name in reviews.columns)
        ).agg(*derived_cols, total)
    if not side_by_side:
        return reviews.join(
            tokens.groupBy("ingest_seq").agg(*derived_cols, total), "ingest_seq"
        ).select(*keep_cols, "total")
    # Store the review in an array on its first row only: on the other rows, a null array is far cheaper than null fields.
    payload = F.when(
        F.expr("coalesce(position, 0) = 0"), F.array(F.struct(*keep_cols))
    ).alias("kept")
    rows = tokens.select("ingest_seq", "part", payload)
    schema = (
        StructType()
        .add("kept", rows.schema["kept"].dataType.elementType)
        .add("total", "double")
    )
    return reduce_by_review(rows, _sum_parts, schema, side_by_side).select(
        "kept.*", "total"
    )
