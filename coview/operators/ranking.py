"""Row numbers over groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: str, order: list[str | Column], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with their place in the group (``pos``, from 0) and the group's size (``n``).

    Rows are dealt out by ranges of (group, order) and numbered within a range, so a
    group of any size is spread over many tasks; ``order`` has to tell all rows apart.
    ``store`` writes a table and reads it back, which fixes the ranges.
    """
    dealt = store(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(group)  # one row for each range that the group touches
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
             .select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                     F.sum("_n").over(whole).alias("n")))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(sizes, [group, "_range"])
            .withColumn("pos", F.col("_before") + F.col("_place")).drop("_range", "_before", "_place"))
