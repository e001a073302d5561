"""Mixing sources by temperature, within a token budget.

A source with a share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``.  The exponent is bisected between 0 (all sources alike) and
1 (as they come) until the weights have a wanted entropy or repeat no source
more often than allowed.  If both are wanted, a source that would be repeated
too often stays at its limit, and the others share what it leaves by their
weights.  Each source then issues its documents in passes over
its blocks, every pass in another order, until its part of the budget is used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

BLOCK_DOCS = 2_000
STEPS = 24
# Up to about four passes, repeated text still teaches a model nearly as much as new text.
REPEATS = 4.0


def _tokens(text: F.Column) -> F.Column:
    """Words between white space, and one token that ends the document."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def mixing_weights(tokens: np.ndarray, sources: np.ndarray, budget: int, evenness: float | None,
                   repeats: float | None) -> tuple[float, float]:
    """The exponent and factor by which sources share the budget.

    ``tokens`` are the different sizes of sources in ascending order and
    ``sources`` says how many have each.  A source is due ``factor * (its
    tokens / the most tokens) ** exponent``, but at most ``repeats`` times its
    tokens.  The exponent is the largest that reaches the wanted entropy, or
    without one the smallest that keeps every source within the repeats.
    """
    if evenness is None and repeats is None:
        raise ValueError("give evenness, repeats or both")
    limit = tokens * (np.inf if repeats is None else repeats)
    # What the smaller sizes take when they are at their limit.
    taken = np.concatenate([[0.0], np.cumsum(sources * limit)[:-1]])

    def factor(exponent: float) -> float:
        weight = (tokens / tokens[-1]) ** exponent
        factors = (budget - taken) / np.cumsum((sources * weight)[::-1])[::-1]
        within = factors * weight <= limit
        return float(factors[within.argmax()]) if within.any() else np.inf

    def entropy(exponent: float) -> float:
        due = np.minimum(factor(exponent) * (tokens / tokens[-1]) ** exponent, limit)
        part = due / (sources * due).sum()
        return float(-(sources * part * np.log(part)).sum())

    def meets(exponent: float) -> bool:
        if evenness is not None:
            return entropy(exponent) >= evenness * highest
        weight = (tokens / tokens[-1]) ** exponent
        return bool(weight[0] / (sources * weight).sum() * budget <= limit[0])

    highest = entropy(0.0)
    good, bad = (0.0, 1.0) if evenness is not None else (1.0, 0.0)
    if sources.sum() < 2:
        good = 1.0
    elif meets(bad):
        good = bad
    else:
        for _ in range(STEPS):
            middle = (good + bad) / 2
            good, bad = (middle, bad) if meets(middle) else (good, middle)
    return good, factor(good)


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                budget: int | None = None, evenness: float | None = 0.95, repeats: float | None = None,
                seed: int = 0) -> DataFrame:
    """Documents drawn so that every source has its weight in the token budget.

    ``budget`` defaults to the tokens of all documents.  ``repeats`` limits how
    often a source may be issued, and ``evenness`` is the wanted entropy as a
    share of the highest possible within that limit.  If the limit does not
    allow the whole budget, every source is issued as often as it allows.
    Returns ``document`` (the whole
    row), ``source``, ``tokens``, ``pass`` (from 0) and ``progress``: the part
    of the source's budget issued before the document's block.  Reading in
    order of ``progress`` meets every source in its weight throughout.

    In the block where a source's budget ends, documents that no longer fit are
    passed over, so what stays unused is less than the shortest of them.  Null
    is a source of its own, rows that repeat an id are issued together, as are
    rows without an id that repeat a text, a null text counts as one token, and
    an empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("document"), source.alias("group"), _tokens(F.col(text_col)).alias("tokens"),
                       F.xxhash64(F.when(F.col(id_col).isNull(), F.col(text_col)), id_col, F.lit(seed)).alias("draw"))
    sized = stored(rows.select("group", "tokens", "draw"), "source-mix")
    totals = stored(sized.groupBy("group").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")),
                    "source-mix")
    # Different sizes are few: n of them need n * n / 2 tokens.
    sizes = totals.groupBy("tokens").agg(F.count(F.lit(1)).alias("sources")).orderBy("tokens").toArrow()
    tokens, sources = (sizes.column(name).to_numpy() for name in ("tokens", "sources"))
    budget = budget or int((tokens * sources).sum())
    exponent, factor = mixing_weights(tokens, sources, budget, evenness, repeats) if len(tokens) else (1.0, 0.0)
    due = F.round(F.pow(F.col("tokens") / F.lit(float(tokens[-1]) if len(tokens) else 1.0), F.lit(exponent)) * factor)
    if repeats is not None:
        due = F.least(due, F.floor(F.col("tokens") * F.lit(float(repeats))).cast("double"))
    plan = stored(totals.select(
        "group", F.col("tokens").alias("held"), due.cast("long").alias("due"),
        F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks")), "source-mix")

    def in_blocks(frame: DataFrame) -> DataFrame:
        return frame.join(plan.select("group", "blocks"), "group").withColumn(
            "block", F.pmod(F.shiftrightunsigned("draw", 32), F.col("blocks")))

    last = F.floor(F.col("due") / F.col("held"))
    order = F.xxhash64("group", "pass", "block", F.lit(seed))
    before = (Window.partitionBy("group", "pass").orderBy(order, "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    issued = stored(
        in_blocks(sized).groupBy("group", "block").agg(F.sum("tokens").alias("size")).join(plan, "group")
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("start", F.col("pass") * F.col("held") + F.coalesce(F.sum("size").over(before), F.lit(0)))
        .where("start < due")
        .select("group", "block", "pass", (F.col("start") / F.col("due")).alias("progress"),
                F.when(F.col("start") + F.col("size") > F.col("due"), F.col("due") - F.col("start")).alias("room")),
        "source-mix")
    # In the block where the budget ends, documents that still fit are taken in the order of their draw.
    taken = F.aggregate(
        F.sort_array(F.collect_list(F.struct("draw", "tokens"))),
        F.struct(F.col("room"), F.array().cast("array<long>").alias("draws")),
        lambda so_far, doc: F.when(doc["tokens"] <= so_far["room"], F.struct(
            (so_far["room"] - doc["tokens"]).alias("room"),
            F.concat(so_far["draws"], F.array(doc["draw"])).alias("draws"))).otherwise(so_far),
        lambda so_far: so_far["draws"])
    ends = (in_blocks(sized).join(issued.where("room is not null").select("group", "block", "room"), ["group", "block"])
            .groupBy("group", "block", "room", "draw").agg(F.sum("tokens").alias("tokens"))
            .groupBy("group", "block", "room").agg(taken.alias("taken")))
    schedule = stored(issued.join(ends, ["group", "block", "room"], "left"), "source-mix")
    return (in_blocks(rows).join(schedule, ["group", "block"])
            .where(F.col("room").isNull() | F.array_contains("taken", F.col("draw")))
            .select("document", F.col(f"document.{source_col}").alias("source"), "tokens",
                    F.col("pass").cast("int").alias("pass"), "progress"))
