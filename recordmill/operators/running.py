"""Running sums in a file's line order without gathering a file into one task.

Documents (JSON arrays, XML, SQL dumps) are cut into records by counting
brackets, tags or statement ends in reading order.  A plain window over a
whole file would put one very large file into a single task, so the running
total is computed in two levels: block totals per (file, block of lines), a
small window over those blocks, then a window inside each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block; a block is the largest unit one window task sorts.
BLOCK_LINES = 65536


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column],
                 line_col: str = "line_no", inclusive: bool = True,
                 block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add one running-total column per entry of ``values``.

    ``keys`` partition the sums (usually ``file_id``), ``order`` orders rows
    inside a key and must start with ``line_col``.  With ``inclusive`` the
    current row counts; otherwise the total covers the rows before it only.
    """
    keys = list(keys)
    names = list(values)
    tmp = df.withColumn("_blk", F.floor(F.col(line_col) / F.lit(block_lines))).withColumns(
        {f"_d_{n}": F.coalesce(v.cast("long"), F.lit(0).cast("long")) for n, v in values.items()})
    blocks = tmp.groupBy(*keys, "_blk").agg(*[F.sum(f"_d_{n}").alias(f"_bs_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_blk", *[
        F.coalesce(F.sum(f"_bs_{n}").over(before), F.lit(0).cast("long")).alias(f"_bo_{n}") for n in names])
    joined = tmp.join(blocks, [*keys, "_blk"])
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = joined.withColumns({
        n: F.col(f"_bo_{n}") + F.coalesce(F.sum(f"_d_{n}").over(within), F.lit(0).cast("long")) for n in names})
    return out.drop("_blk", *[f"_d_{n}" for n in names], *[f"_bo_{n}" for n in names])
