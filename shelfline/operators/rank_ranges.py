"""Express an integer point-in-range join as an equi-join, with no wasted comparisons.

A naive range join compares every range with every point of the same key. Here, as in a segment tree, each range is
decomposed into aligned blocks of size 1, 2, 4, ..., at most two of each size, and each point maps to the one block
of each size that contains it. A range and a point share exactly one block if the point is in the range and none
otherwise. Each side grows by only a logarithmic factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = "block"


def explode_range_blocks(ranges: DataFrame, low_col: str, high_col: str) -> DataFrame:
    """Explode each range `[low_col, high_col)` into one row per `block`. Indexes are 1-based."""
    start = F.col(low_col)
    end = F.col(high_col)
    size = F.col("_size")
    start_block = _integer_divide(start + size - 1, size)
    end_block = _integer_divide(end, size)
    # Emit a block at this size only if it lies within the range and its segment tree sibling does not.
    boundary_blocks = F.array(
        F.when(start_block % 2 == 1, start_block),
        F.when(end_block % 2 == 1, end_block - 1),
    )
    return (
        _explode_block_sizes(ranges.filter(start < end), end - start)
        .filter(start_block < end_block)
        .withColumn("_index", F.explode(boundary_blocks))
        .filter(F.isnotnull("_index"))
        .withColumn(BLOCK, _block_id(F.col("_index"), size))
        .drop(low_col, high_col, "_size", "_index")
    )


def explode_point_blocks(points: DataFrame, index_col: str) -> DataFrame:
    """Explode each point into one row per `block` that contains its index and can be part of a range."""
    index, size = F.col(index_col), F.col("_size")
    return (
        _explode_block_sizes(points, index)
        .withColumn(BLOCK, _block_id(_integer_divide(index, size), size))
        .drop(index_col, "_size")
    )


def _explode_block_sizes(df: DataFrame, max_size: Column) -> DataFrame:
    """Explode each row into one row per power of two, `_size`, up to `max_size`."""
    levels = df.withColumn(
        "_size", F.explode(F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1))
    )
    return levels.withColumn("_size", F.expr("shiftleft(1L, _size)"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _block_id(index: Column, size: Column) -> Column:
    """Return twice the block's midpoint, which is unique across block sizes and positions."""
    return (2 * index + 1) * size
