"""Exact positions in one order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.joins import with_known_size

_ROW_BITS = 33  # of monotonically_increasing_id; the rest is the partition


def ranked(rows: DataFrame, *order: str | Column, name: str = "rank") -> DataFrame:
    """Add each row's place in the order, from 1; rows that tie follow each other in no fixed order.

    Rows are dealt out by ranges of the order and numbered within their range; then the sizes of the earlier
    ranges are added. No task sees more than one range, apart from one row for each range. The rows are read
    twice (once to find the ranges), so pass a saved table if they are costly to compute.
    """
    numbered = with_known_size(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                               .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_place", _ROW_BITS)
    parts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = parts.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (numbered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + place + 1).drop("_part", "_place", "_start"))
