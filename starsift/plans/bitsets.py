"""Bitset membership flags that avoid shuffling wide rows to join them to a list of keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.sizing import broadcast_if_measured_small


def with_membership(
    rows: DataFrame, members: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, flagging rows whose unique integer ``key`` is in ``members``. Null keys never match.

    Members are packed into bitsets of 64 consecutive keys, so up to 64 times as many keys fit in a broadcast.
    If the bitsets are still too large, a shuffle join is used, with each bitset matching at most 64 rows.
    """
    word_index = F.expr(f"shiftright(bigint({key}), 6) as _word")
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitsets = broadcast_if_measured_small(
        members.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_member = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return (
        rows.select("*", word_index)
        .join(bitsets, "_word", "left")
        .select(*rows.columns, is_member.alias(output_col))
    )
