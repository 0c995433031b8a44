"""Mix sources to target shares by iterative proportional fitting.

Token counts are summed by source, language and topic. The sums are then scaled to the target
share of each source, of each language and of each topic in turn, until all three hold at once.
The ratio of a cell's fitted tokens to its own, at most 1, gives each document's probability of being
drawn. Their sum is a stated share of the corpus, whatever its rarest cell holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flagwise.llm.scratch import Scratch
from flagwise.llm.text import join_by_key, text_of

DIMENSIONS = ("source", "lang", "topic")

#: Target shares follow the natural shares to this power: below 1, small groups gain.
TEMPERATURES = {"source": 0.7, "lang": 0.8, "topic": 0.9}

#: The share of all tokens that is drawn.
KEPT_SHARE = 0.6
#: Bound of a cell's weight in multiples of its tokens, for shares that contradict each other.
MOST_WEIGHT = 1e6

#: A document's topic is the first whose pattern its text holds; else ``prose``.
TOPICS = {"legal": r"(?i)licen[sc]e|all rights reserved", "contact": r"\S@\S+\.\S", "table": r" \| "}


def topic_of(text: Column) -> Column:
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def _targets(values: DataFrame, budget: float) -> DataFrame:
    """``want``: the budget dealt by ``_share``; what a value can't fill goes to the others in proportion."""
    level = 0.0
    while True:
        full = F.col("own") <= level * F.col("_share")
        found = values.agg(F.sum(F.when(full, F.col("own"))).alias("own"), F.sum(F.when(~full, F.col("_share"))).alias("share")).first()
        higher = (budget - (found["own"] or 0)) / found["share"] if found["share"] else level
        if higher <= level * (1 + 1e-9):
            return values.withColumn("want", F.least("own", level * F.col("_share")))
        level = higher


def rake(
    cells: DataFrame, shares: dict[str, dict[str, float]], scratch: Scratch, kept_share: float = KEPT_SHARE, tolerance: float = 0.001, rounds: int = 40
) -> DataFrame:
    """Fit ``tokens`` to the shares of each dimension; adds the column ``fitted``, at most ``tokens``.

    ``shares`` gives, for a dimension, the wanted share of its values; a dimension left out, or a
    value without a share, follows :data:`TEMPERATURES`. Shares are brought to a sum of 1. The fitted
    tokens are ``kept_share`` of all. A value that has too few for its share is taken whole and the others
    fill its place; only if its share was given does the total fall instead, so that the share holds.
    If some combination of values doesn't occur, the shares may contradict each other; the fit then
    ends after ``rounds``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    budget, groups = kept_share * total, {}
    for dim in DIMENSIONS:
        values = cells.groupBy(dim).agg(F.sum("tokens").alias("own"))
        share, given = F.pow(F.col("own") / max(total, 1), TEMPERATURES[dim]), shares.get(dim, {})
        for value, wanted in given.items():
            share = F.when(F.col(dim) == value, F.lit(float(wanted))).otherwise(share)
        values = scratch.save(values.select(F.col(dim).alias("_value"), "own", share.alias("_share")), "values")
        whole = values.agg(F.sum("_share")).first()[0] or 1.0
        values = groups[dim] = values.withColumn("_share", F.col("_share") / whole)
        most = values.where(F.col("_value").isin(list(given)) & (F.col("_share") > 0)).agg(F.min(F.col("own") / F.col("_share"))).first()[0]
        budget = min(budget, budget if most is None else most)
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for dim, values in groups.items():
        values = _targets(values, budget).select("_value", F.col("want").alias(f"want_{dim}"))
        fitted = fitted.join(values, fitted[dim].eqNullSafe(values["_value"])).drop("_value")
    fitted = scratch.save(fitted, "cells")
    # A cell's weight may pass its tokens; what it gives doesn't, and the cells beside it make up for that.
    taken = F.least("weight", "tokens")
    for _ in range(0, rounds, 4):
        for _ in range(4):
            for dim in DIMENSIONS:
                now = F.sum(taken).over(Window.partitionBy(dim))
                step = F.coalesce(F.try_divide(f"want_{dim}", now), F.lit(0.0))
                fitted = fitted.withColumn("weight", F.least(F.col("weight") * step, F.col("tokens") * MOST_WEIGHT))
        fitted = scratch.save(fitted, "fitted")
        off = [fitted.groupBy(dim).agg(F.abs(F.sum(taken) - F.first(f"want_{dim}")).alias("off")) for dim in DIMENSIONS]
        if max(o.agg(F.max("off")).first()[0] or 0 for o in off) <= tolerance * budget:
            break
    return fitted.withColumn("fitted", taken)


def draw_documents(
    docs: DataFrame,
    shares: dict[str, dict[str, float]] | None = None,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    kept_share: float = KEPT_SHARE,
) -> DataFrame:
    """Each document's cell, its ``probability`` of being drawn and whether it is (``kept``).

    Tokens are counted as words between white space. About ``kept_share`` of them are drawn (see
    :func:`rake`), and no document twice. The draw depends on the id, the text and the seed alone;
    repeated rows share their fate. A null source or language is a value of its own, a null text has
    no tokens and is never drawn. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    text = text_of(text_col)
    rows = scratch.save(
        docs.select(
            F.col(id_col).alias("doc_id"),
            "source",
            "lang",
            topic_of(text).alias("topic"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
            F.xxhash64(text).alias("text_key"),
        ),
        "rows",
    )
    cells = scratch.save(rows.where("tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "sums")
    fitted = rake(cells, shares or {}, scratch, kept_share)
    rates = fitted.select(*[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], (F.col("fitted") / F.col("tokens")).alias("rate"))
    same_cell = [F.col(d).eqNullSafe(F.col(f"cell_{d}")) for d in DIMENSIONS]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11) / F.lit(float(1 << 53))
    probability = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(F.lit(0.0))
    return rows.join(rates, same_cell[0] & same_cell[1] & same_cell[2], "left").select(
        *rows.columns, probability.alias("probability"), (draw < probability).alias("kept")
    )


def mix_documents(docs: DataFrame, shares: dict[str, dict[str, float]] | None = None, seed: int = 42) -> DataFrame:
    """The drawn rows of ``docs``, with all their columns."""
    drawn = draw_documents(docs, shares, seed).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    return join_by_key(docs, drawn, "left_semi")
