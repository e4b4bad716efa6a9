"""Mixing sources by temperature: flatten source shares, then draw whole documents to a token budget.

Each source's share of tokens is raised to an exponent and the results are normalised. The exponent is found by
bisection, small enough for the wanted evenness (entropy). Sources that would repeat too often are held at the limit,
and the others share the rest of the budget.
Everything on the tables is SQL functions; the driver only sees one total per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

TARGET_EVENNESS = 0.95
MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000
BYTES_PER_TOKEN = 4
SEED = 17


def estimated_tokens(text_col: str = "text") -> Column:
    """A token for every four bytes of UTF-8, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / BYTES_PER_TOKEN)).cast("long")


def tempered_weights(totals: list[int], exponent: float) -> list[float]:
    """Shares of ``totals``, each raised to ``exponent``, adding up to one."""
    high = max(totals)
    raised = [(n / high) ** exponent for n in totals]
    whole = sum(raised)
    return [r / whole for r in raised]


def find_exponent(totals: list[int], budget: float, evenness: float = TARGET_EVENNESS,
                  max_repeats: float = MAX_REPEATS) -> float:
    """The largest exponent up to 1 at which the weights' entropy is ``evenness`` times that of equal weights.

    It is raised where a source would otherwise be read more than ``max_repeats`` times. At 1, shares stay as they are.
    """
    def even(x: float) -> bool:
        return -sum(w * math.log(w) for w in tempered_weights(totals, x) if w) >= evenness * math.log(len(totals)) - 1e-12

    def repeats_too_often(x: float) -> bool:
        return max(w * budget / n for w, n in zip(tempered_weights(totals, x), totals)) > max_repeats

    def last_true(holds, low: float) -> float:
        high = 1.0
        if holds(high):
            return high
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if holds(middle) else (low, middle)
        return high if holds is repeats_too_often else low

    exponent = last_true(even, 0.0)
    return last_true(repeats_too_often, exponent) if repeats_too_often(exponent) else exponent


def share_budget(totals: list[int], budget: float, evenness: float = TARGET_EVENNESS,
                 max_repeats: float = MAX_REPEATS) -> tuple[int, float, float]:
    """Sources up to the first number's tokens are read ``max_repeats`` times; others their tokens, raised to the second
    number, times the third.

    Smaller sources repeat more, so those held at the limit are always the smallest. The exponent is found anew for
    the sources that remain.
    """
    left, held = sorted(totals), 0
    while True:
        exponent = find_exponent(left, budget, evenness, math.inf)
        factor = budget / sum(n ** exponent for n in left)
        over = [n for n in left if factor * n ** exponent > max_repeats * n * (1 + 1e-9)]
        if not over or len(over) == len(left):
            return held, exponent, factor
        held = max(over)
        budget -= max_repeats * sum(over)
        left = left[len(over):]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", tokens: Column | None = None,
                budget_tokens: int | None = None, evenness: float = TARGET_EVENNESS,
                max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS, seed: int = SEED) -> DataFrame:
    """One row per drawn document and epoch: id, ``mix_source``, ``epoch``, ``position`` and ``mix_tokens``.

    Each source gets its part of the budget (by default all tokens there are, at most ``max_repeats`` times as many),
    see :func:`share_budget`. Its documents are dealt to blocks; in every epoch the blocks come in a new random order, and the budget
    ends inside the last one, at the document that reaches it. ``position`` runs from 0 to 1 in each source, so reading
    all rows in its order keeps the weights throughout.

    A null source is a source of its own, named "". Repeated rows are drawn one by one. A null or empty text
    counts as one token. An empty table gives an empty result.
    """
    amount = estimated_tokens() if tokens is None else tokens
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.greatest(F.lit(1), F.coalesce(amount, F.lit(1))).cast("long").alias("tokens")))
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("total"))
    found = [r["total"] for r in totals.select("total").collect()] or [1]
    budget = min(budget_tokens or sum(found), max_repeats * sum(found))
    held, exponent, factor = share_budget(found, budget, evenness, max_repeats)
    quota = F.when(F.col("total") <= held, F.col("total") * F.lit(float(max_repeats))).otherwise(
        F.pow(F.col("total").cast("double"), F.lit(exponent)) * F.lit(factor))
    plan = totals.select("source", "total", quota.alias("quota"),
                         F.ceil(F.col("total") / F.lit(block_tokens)).alias("blocks"))

    dealt = rows.join(plan.select("source", "blocks"), "source").withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks"))).drop("blocks")
    # A large source is spread by its blocks from here on.
    dealt = dealt.repartition("source", "block")
    blocks = dealt.groupBy("source", "block").agg(F.sum("tokens").alias("size")).join(plan, "source")
    epochs = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("quota") / F.col("total") - 1e-9) - 1).cast("int"))
    blocks = blocks.withColumn("epoch", F.explode(epochs)).withColumn(
        "turn", F.xxhash64("source", "block", "epoch", F.lit(seed)))
    drawn = blocks.selectExpr(
        "source AS s", "block AS b", "epoch", "size", "quota",
        "sum(size) OVER (PARTITION BY source ORDER BY epoch, turn, block ROWS UNBOUNDED PRECEDING) - size AS ahead"
    ).where("ahead < quota - 1e-6 * quota")
    placed = dealt.join(drawn, (F.col("source") == F.col("s")) & (F.col("block") == F.col("b")))
    columns = ["id", "source", "epoch", "tokens", "ahead", "quota"]
    inside = placed.where("ahead + size <= quota * (1 + 1e-9)").select(*columns)
    # The blocks in which budgets end: one for each source.
    ending = placed.where("ahead + size > quota * (1 + 1e-9)").selectExpr(
        "id", "source", "epoch", "tokens", "quota", "ahead + sum(tokens) OVER (PARTITION BY source, block, epoch "
        f"ORDER BY xxhash64(id, epoch, {seed}), id ROWS UNBOUNDED PRECEDING) - tokens AS ahead"
    ).where("ahead < quota").select(*columns)
    return inside.union(ending).select(
        F.col("id").alias(id_col), F.col("source").alias("mix_source"), "epoch",
        F.least(F.lit(1.0), F.col("ahead") / F.col("quota")).alias("position"), F.col("tokens").alias("mix_tokens"))
