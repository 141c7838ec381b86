"""Sampling rates that bring a corpus to target weights per source.

Membership is soft: a document without a source, and to a small part every
document, belongs to the sources of labelled documents that look alike.  Alike
means the same language, length and share of accented letters; a table of the
labelled documents' sources for each such look is the classifier.

A document's rate is fitted by projected-gradient least squares, so that the
expected token totals of the sources meet their targets with no rate below
zero.  Steps are bounded by what a source shares with all others, so they settle
however many documents have no source; momentum makes them few.  Documents with the same source and look have the same rate, so Spark
first sums them up and every step works on this small table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.session import materialise

#: Part of a labelled document's membership that follows its look, not its label.
LABEL_DOUBT = 0.05
MOST_STEPS = 2000
TOLERANCE = 1e-4


def _look(text: str, lang: str) -> Column:
    size = F.length(text)
    return F.struct(
        F.pmod(F.xxhash64(lang), F.lit(256)).alias("lang"),
        F.floor(F.log2(size + 1)).alias("length"),
        F.floor((F.octet_length(text) - size) * 20 / (size + 1)).alias("accents"),
    )


def _memberships(groups: DataFrame) -> DataFrame:
    """Adds ``members``: the sources that a group belongs to, with probabilities.

    Groups whose source is not ``wanted`` belong to none, and none belong to it.
    """
    labelled = groups.where("source is not null and wanted")
    by_look = labelled.groupBy("look", "source").agg(F.sum("documents").alias("n"))
    overall = labelled.groupBy("source").agg(F.sum("documents").alias("n"))

    def table(counts: DataFrame, *key: str) -> DataFrame:
        """Sources and their probabilities per key; the number of sources bounds a list."""
        listed = counts.groupBy(*key).agg(F.collect_list(F.struct("source", "n")).alias("all"), F.sum("n").alias("total"))
        return listed.select(*key, F.transform("all", lambda x: F.struct(x["source"].alias("source"), (x["n"] / F.col("total")).alias("p"))).alias("guess"))

    usual = F.lit(0).alias("any")
    guessed = (
        groups.join(table(by_look, "look"), "look", "left").withColumn("any", F.lit(0))
        .join(table(overall.select("*", usual), "any").withColumnRenamed("guess", "usual"), "any", "left")
        .withColumn("guess", F.coalesce("guess", "usual"))
    )
    own = F.array(F.struct(F.col("source"), F.lit(1 - LABEL_DOUBT).alias("p")))
    doubted = F.transform("guess", lambda x: F.struct(x["source"].alias("source"), (x["p"] * LABEL_DOUBT).alias("p")))
    return guessed.select(
        "source", "look", "tokens", "wanted",
        F.when(F.col("source").isNull(), F.col("guess")).when(F.col("wanted"), F.concat(own, doubted)).alias("members"),
    )


def _rate(prices: dict[str, float]) -> Column:
    """The projected rate: one plus the prices of the sources a group belongs to, not below zero."""
    if not prices:
        return F.when(F.col("wanted"), 1.0).otherwise(0.0)
    table = F.create_map(*(F.lit(x) for pair in prices.items() for x in pair))
    fitted = F.aggregate("members", F.lit(1.0), lambda s, x: s + x["p"] * F.element_at(table, x["source"]))
    return F.when(F.col("wanted"), F.greatest(F.lit(0.0), fitted)).otherwise(0.0)


def fit_prices(totals: Callable[[dict[str, float]], dict[str, float]], targets: dict[str, float], present: dict[str, float]) -> dict[str, float]:
    """The prices at which the sources' ``totals`` meet their targets.

    ``present`` are the totals at no prices.  A price moves all totals together
    by at most its source's present total, which bounds the step.  ValueError if
    the targets are not met, as when no rates of zero or more can meet them.
    """
    prices = last = dict.fromkeys(present, 0.0)
    pace, allowed = 1.0, TOLERANCE * sum(targets.values())
    for _ in range(MOST_STEPS):
        now = totals(prices)
        missing = {s: targets[s] - now.get(s, 0.0) for s in present}
        if max(map(abs, missing.values())) <= allowed:
            return prices
        new = {s: p + missing[s] / present[s] for s, p in prices.items()}
        if sum(missing[s] * (new[s] - last[s]) for s in present) < 0:
            pace = 1.0
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        prices = {s: x + (pace - 1) / faster * (x - last[s]) for s, x in new.items()}
        last, pace = new, faster
    raise ValueError(f"no sampling rates found that meet the weights; tokens still missing by source: {missing}")


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.2) -> DataFrame:
    """How often to take each document so that sources reach target weights.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; all its
    columns stay, and columns named as the new ones are replaced.  ``weights``
    gives sources their share of all tokens (any scale; sources not named get
    none).  Without it, targets are the present shares to the power of
    ``1 - evenness``.  The total is the smallest at which no source has to be
    cut.  Tokens are runs of characters other than white space.

    Adds ``n_tokens``, ``rate`` (expected number of copies, 0 or more) and
    ``copies`` (a whole number next to the rate, drawn by a hash of ``doc_id``).
    Null and empty texts have no tokens and are rated like others of their
    source.  If no document has a source all rates are 1.  Weights that no rates
    can meet are a ValueError.
    """
    documents = documents.drop("n_tokens", "rate", "copies")
    text = F.coalesce("text", F.lit(""))
    keyed = documents.withColumns(
        {"n_tokens": F.regexp_count(text, F.lit(r"\S+")).cast("long"), "_look": _look(text, "lang"), "_source": F.col("source")}
    ).withColumn("_look", F.to_json("_look"))
    groups = keyed.groupBy(F.col("_source").alias("source"), F.col("_look").alias("look")).agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    named = F.lit(True) if weights is None else F.col("source").isin([s for s, w in weights.items() if w > 0])
    groups = groups.withColumn("wanted", F.col("source").isNull() | named)
    groups = materialise(_memberships(materialise(groups, "looks")), "memberships")

    def totals(prices: dict[str, float]) -> dict[str, float]:
        """Expected tokens of every source."""
        member = groups.select((F.col("tokens") * _rate(prices)).alias("taken"), F.explode("members").alias("m"))
        return dict(member.groupBy("m.source").agg(F.sum(F.col("taken") * F.col("m.p"))).collect())

    present = {s: taken for s, taken in totals({}).items() if taken > 0}
    if weights is None:
        weights = {s: taken ** (1 - evenness) for s, taken in present.items()}
    scale = max((taken / weights[s] for s, taken in present.items()), default=0.0) / (1 - LABEL_DOUBT)
    prices = fit_prices(totals, {s: scale * weights[s] for s in present}, present) if present else {}
    rated = groups.select(F.col("source").alias("_rated"), F.col("look").alias("_seen"), _rate(prices).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (
        keyed.join(rated, F.col("_source").eqNullSafe(F.col("_rated")) & (F.col("_look") == F.col("_seen")))
        .withColumn("copies", F.floor(F.col("rate") + draw))
        .select(*documents.columns, "n_tokens", "rate", "copies")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and number of copies of every document for a more even mix of sources."""
    rates = source_rates(spark.read.parquet(f"{folder}/documents.parquet"))
    return rates.select("doc_id", "source", "n_tokens", "rate", "copies")
