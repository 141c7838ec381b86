"""Connected components of a link table, entirely in Spark.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each step hangs the neighbours of
a node below the smallest node seen, until every component is one star around
its smallest id.  No node's links are ever gathered into one task: each step is
a partial minimum per node and an equi-join, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.session import discard, write_scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    smallest = both.groupBy(F.col("child").alias("hub")).agg(F.min("parent").alias("least"))
    return (
        both.where("parent > child")
        .join(smallest, F.col("child") == F.col("hub"))
        .select(F.col("parent").alias("child"), F.least("hub", "least").alias("parent"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("child").alias("hub")).agg(F.min("parent").alias("least"))
    moved = (
        links.join(smallest, F.col("child") == F.col("hub"))
        .where("parent <> least")
        .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    )
    return moved.union(smallest.select(F.col("hub").alias("child"), F.col("least").alias("parent")))


def _unsettled(links: DataFrame) -> bool:
    """Whether some node has two parents or is itself another node's parent."""
    twice = links.groupBy("child").count().where("count > 1").select("child")
    chained = links.join(links.select(F.col("parent").alias("child")), "child", "left_semi").select("child")
    return not twice.union(chained).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has two long columns; direction, repeats and self-links do not
    matter, links with a null end are ignored.  Returns ``id`` and
    ``component_id`` with one row per node that has a link to another node and
    is not itself the smallest of its component; all other nodes are their own
    component.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns[:2])
    path = write_scratch(
        links.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(), "links"
    )
    while _unsettled(spark.read.parquet(path)):
        before = path
        path = write_scratch(_small_star(_large_star(spark.read.parquet(before)).distinct()).distinct(), "links")
        discard(spark, before)
    return spark.read.parquet(path).select(F.col("child").alias("id"), F.col("parent").alias("component_id"))
