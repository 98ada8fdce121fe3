"""Consecutive numbers and neighbours for rows in a global order.

Looking at the row before or after in a table sorted over many partitions needs
more than a window per key: a window holds its whole key in one task, and one
key may own a third of all rows. Here rows are numbered in their global order
first. Windows then run over blocks of consecutive numbers, each with the row
before and after it, so every task sees the same number of rows whatever the
keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def number_rows(df: DataFrame, order: list[str | Column], folder: str) -> DataFrame:
    """``df`` with its rows' ``position`` (1, 2, ...) in ``order``, written to the new ``folder``.

    The sort splits the rows evenly over partitions; the number of rows in
    each of them, one value a partition, turns places within a partition into
    global positions.
    """
    spark = df.sparkSession
    # The id holds the partition in its upper and the place within it in its lower 33 bits.
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    before, starts = 0, []
    for r in placed.groupBy("_part").agg(F.count("*").alias("n")).orderBy("_part").collect():
        starts.append((r._part, before))
        before += r.n
    offsets = spark.createDataFrame(starts, "_part long, _before long")
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, position.alias("position"))


def with_neighbours(numbered: DataFrame, previous: dict[str, Column], following: dict[str, Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add values taken from the row before (``previous``) and after (``following``) in the order of ``position``.

    Values are null where there is no such row.
    """
    at = F.col("position")
    own = F.floor(at / block_rows)
    # A row at the edge of its block is also sent to the next one, as a neighbour only.
    blocks = F.array_distinct(F.array(own, F.floor((at - 1) / block_rows), F.floor((at + 1) / block_rows)))
    window = Window.partitionBy("_block").orderBy("position")
    values = {name: F.lag(value).over(window) for name, value in previous.items()}
    values |= {name: F.lead(value).over(window) for name, value in following.items()}
    spread = numbered.select("*", F.explode(blocks).alias("_block")).withColumns(values)
    return spread.where(F.col("_block") == own).drop("_block")
