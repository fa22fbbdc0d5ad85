"""Splitting a table into blocks of rows that follow each other in the order of a key.

Jobs that look at neighbours in a global order can then work on each block on
its own and only have to treat the rows at its borders apart.  Blocks are about
as even as Spark's range partitioning makes them.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_keys(rows: DataFrame, key: list[str], blocks: int | None = None) -> list[tuple]:
    """The smallest key of every block, in ascending order.

    Every returned key belongs to a row, so no block is empty.  Key columns hold
    no nulls.  There are at most ``blocks`` (by default the session's number of
    shuffle partitions) blocks; only their first keys reach the driver.  Rows of
    equal keys are in one block.
    """
    if blocks is None:
        blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select(F.struct(*key).alias("key")).repartitionByRange(blocks, "key")
    firsts = ranged.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).collect()
    return sorted(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r.key) for r in firsts)


def place_in_blocks(rows: DataFrame, firsts: list[tuple], key: list[str]) -> Column:
    """``struct<block int, first boolean>`` of a row's key.

    ``block`` counts from 0; ``first`` tells whether the key is the block's smallest.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(firsts)

    @F.arrow_udf("struct<block int, first boolean>")
    def place(*columns: pa.Array) -> pa.Array:
        borders = shipped.value
        keys = list(zip(*[c.to_pylist() for c in columns], strict=True))
        blocks = [bisect_right(borders, k) - 1 for k in keys]
        first = [borders[b] == k for b, k in zip(blocks, keys, strict=True)]
        return pa.StructArray.from_arrays([pa.array(blocks, pa.int32()), pa.array(first, pa.bool_())], ["block", "first"])

    return place(*key)
