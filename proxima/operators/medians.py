"""Exact medians of groups of any size.

A group's values are never gathered as long as they are many.  They are counted in
equal ranges between the smallest and the largest one, and only the range that
holds the middle is looked at again, until it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.session import materialise

RANGES = 1000  # ranges that a pass counts
GATHERED = 10000  # values that a task may gather for one group


def exact_medians(rows: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """The median of ``value`` for every combination of ``keys`` (neither key null).

    Null values don't count; a group without others has no row.  An even number of
    values gives the mean of the two middle ones.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias("_x")).where("_x is not null")
    summary = [F.count("*").alias("_size"), F.min("_x").alias("_low"), F.max("_x").alias("_high")]
    middle = F.posexplode(F.array_distinct(F.array(F.expr("(_size - 1) div 2"), F.expr("_size div 2")))).alias("_which", "_rank")
    wanted = materialise(rows.groupBy(*keys).agg(*summary).select("*", middle), "medians")
    group = [*keys, "_which", "_rank"]
    large = (F.col("_size") > GATHERED) & (F.col("_low") < F.col("_high"))
    inside = F.col("_x").between(F.col("_low"), F.col("_high"))
    while not wanted.where(large).isEmpty():
        part = F.floor((F.col("_x") - F.col("_low")) / (F.col("_high") - F.col("_low")) * RANGES)
        counted = rows.join(wanted.where(large), keys).where(inside).groupBy(*group, F.least(part, F.lit(RANGES - 1)).alias("_part")).agg(*summary)
        before = F.sum("_size").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_size")
        holds = counted.withColumn("_before", before).where("_before <= _rank and _rank < _before + _size")
        narrowed = holds.withColumn("_rank", F.col("_rank") - F.col("_before")).select(*wanted.columns)
        wanted = materialise(wanted.where(~large).unionByName(narrowed), "medians")
    equal = wanted.where("_low = _high").select(*keys, F.col("_low").alias("_x"))
    few = rows.join(wanted.where("_low < _high"), keys).where(inside).groupBy(*group).agg(F.sort_array(F.collect_list("_x")).alias("_xs"))
    found = equal.unionByName(few.select(*keys, F.get("_xs", F.col("_rank").cast("int")).alias("_x")))
    return found.groupBy(*keys).agg(F.avg("_x").alias("median"))
