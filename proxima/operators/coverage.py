"""Choosing places one after the other so that each reaches the most homes not yet reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.session import materialise

CHOICES = "category string, choice_no int, place string, new_homes long"


def choose_places(reach: DataFrame, choices: int) -> DataFrame:
    """Up to ``choices`` places per category, best first; equally good ones by name.

    ``reach`` says which ``places`` (an array without repeats) reach which ``home`` for
    which ``category``.  Homes are counted for every place once.  Each round then takes
    off the homes that the chosen places are the first to reach.  Only the chosen
    places, one per category, come to the driver.
    """
    spark = reach.sparkSession
    reach = materialise(reach.select("category", "places"), "reach")

    def homes_of_places(homes: DataFrame, name: str) -> DataFrame:
        return homes.select("category", F.explode("places").alias("place")).groupBy("category", "place").agg(F.count("*").alias(name))

    left = materialise(homes_of_places(reach, "homes"), "homes-left")
    chosen: list[tuple] = []
    for number in range(1, choices + 1):
        best = left.groupBy("category").agg(F.min(F.struct((-F.col("homes")).alias("minus"), "place")).alias("b")).collect()
        if not best:
            break
        now = [(r.category, r.b.place, [place for category, _, place, _ in chosen if category == r.category]) for r in best]
        chosen += [(r.category, number, r.b.place, -r.b.minus) for r in best]
        choice = F.broadcast(spark.createDataFrame(now, "category string, chosen string, earlier array<string>"))
        reached = reach.join(choice, "category").where(F.array_contains("places", F.col("chosen")) & ~F.arrays_overlap("places", "earlier"))
        rest = F.col("homes") - F.coalesce("gone", F.lit(0))
        left = materialise(
            left.join(homes_of_places(reached, "gone"), ["category", "place"], "left").select("category", "place", rest.alias("homes")).where("homes > 0"),
            "homes-left",
        )
    return spark.createDataFrame(chosen, CHOICES)
