"""Mixing sources to target weights.

A token budget is handed down a tree of domains, languages and sources.  Each node shares its
budget among its children by their weights.  A child that holds too little gives what it can't
fill to its siblings; only what all of them can't fill goes back to the level above.  Each
source then supplies its budget from seeded epochs: whole passes over its documents, and a
prefix of one more pass in an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.repeated_rows import by_id
from tillflow.session import read_table

SEED = 17
#: Sources are ordered by a hash in so many ranges, whose sums give each document's place.
RANGES = 4096

#: Weights by path in the tree; a node that isn't named has weight 1 among its siblings.
WEIGHTS: dict[tuple, float] = {("short",): 2.0, ("long",): 1.0, ("short", "en"): 3.0, ("long", "en"): 3.0}
LONG_WORDS = 1000


def share_out(budget: float, held: dict, weights: dict) -> dict:
    """Share ``budget`` by weight, giving no child more than it holds; the rest goes to its siblings."""
    given, open_ = dict.fromkeys(held, 0.0), {c for c in held if held[c] > 0 and weights[c] > 0}
    left = min(budget, sum(held[c] for c in open_))
    while open_ and left > 1e-9:
        total = sum(weights[c] for c in open_)
        full = {c for c in open_ if held[c] - given[c] <= left * weights[c] / total}
        if not full:
            for c in open_:
                given[c] += left * weights[c] / total
            break
        left -= sum(held[c] - given[c] for c in full)
        given.update({c: held[c] for c in full})
        open_ -= full
    return given


def budgets(held: dict[tuple, float], budget: float, weights: dict[tuple, float]) -> dict[tuple, float]:
    """Tokens for each leaf, a path of equal length for all, given what the leaves can supply."""
    out: dict[tuple, float] = {}

    def down(path: tuple, leaves: dict[tuple, float], amount: float) -> None:
        if len(leaves) == 1 and path in leaves:
            out[path] = min(amount, leaves[path])
            return
        children: dict[tuple, dict] = {}
        for leaf, n in leaves.items():
            children.setdefault(leaf[: len(path) + 1], {})[leaf] = n
        given = share_out(amount, {c: sum(x.values()) for c, x in children.items()}, {c: weights.get(c, 1.0) for c in children})
        for child, x in children.items():
            down(child, x, given[child])

    if held:
        down((), held, budget)
    return out


def mix(docs: DataFrame, tokens: Column, levels: dict[str, Column], weights: dict[tuple, float],
        share: float = 1.0, epochs: int = 3, seed: int = SEED) -> DataFrame:
    """Rows of ``docs`` (as the struct ``row``) with ``epoch`` and ``taken``, the tokens to use from the document's start.

    The budget is ``share`` of all tokens; a document is used at most ``epochs`` times.  ``levels`` gives the tree's
    levels from the top; a null is a node ``unknown``.  Only the last document of a source's prefix is cut.
    A document without tokens is never taken; repeated rows count each; no rows give none.
    The tree's leaves, one row a source, pass through the driver.
    """
    path = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(f"level{i}") for i, c in enumerate(levels.values())]
    keys = [f"level{i}" for i in range(len(path))]
    rows = docs.select(F.struct("*").alias("row"), tokens.cast("long").alias("tokens"), *path).where("tokens > 0")
    held = {tuple(r)[:-1]: r["held"] for r in rows.groupBy(*keys).agg(F.sum("tokens").alias("held")).collect()}
    targets = budgets({leaf: n * epochs for leaf, n in held.items()}, share * sum(held.values()), weights)
    plan = []
    for leaf, target in targets.items():
        whole, rest = divmod(round(target), held[leaf])
        plan.append((*leaf, int(whole), int(rest)))
    schema = ", ".join([f"{k} string" for k in keys] + ["whole int", "rest long"])
    planned = rows.join(F.broadcast(docs.sparkSession.createDataFrame(plan, schema)), keys)  # the driver just made it: a row a source

    passes = planned.where("whole > 0").select("row", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"), F.col("tokens").alias("taken"))

    order = planned.where("rest > 0").withColumn("place", F.xxhash64(F.lit(seed), "whole", F.to_json("row")))
    order = order.withColumn("range", F.expr(f"shiftright(place, {64 - RANGES.bit_length() + 1})"))
    spans = ", ".join([*keys, "range"])
    sums = order.groupBy(*keys, "range").agg(F.sum("tokens").alias("n"))
    sums = sums.selectExpr(*keys, "range", f"sum(n) over (partition by {', '.join(keys)} order by range) - n as base")
    placed = order.join(sums, [*keys, "range"]).selectExpr(
        "row", "whole", "tokens", "rest",
        f"base + sum(tokens) over (partition by {spans} order by place rows unbounded preceding) - tokens as before")
    prefix = placed.where("before < rest").selectExpr("row", "whole as epoch", "least(tokens, rest - before) as taken")
    return passes.unionByName(prefix)


def _words() -> Column:
    return F.regexp_count("text", F.lit(r"\S+"))


def _levels() -> dict[str, Column]:
    return {"domain": F.when(F.col("words") >= LONG_WORDS, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """Which documents, and how many words of each, make up a corpus of the wanted proportions."""
    docs = read_table(spark, tables_dir, "documents")
    light = docs.select("doc_id", "lang", "source", _words().alias("words"))
    return mix(light, F.col("words"), _levels(), WEIGHTS).select("row.*", "epoch", "taken")


def mix_stage(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Nine tenths of the corpus in the wanted proportions as far as it allows, no document twice.

    Documents are chosen by their ids and kept whole.  Of rows that repeat both doc_id and text one takes part.
    Rows without a doc_id can't be chosen and all stay, beside the nine tenths.
    """
    named, unnamed = by_id(docs)
    light = named.select("doc_id", "lang", "source", _words().alias("words"))
    chosen = mix(light, F.col("words"), _levels(), WEIGHTS, share=0.9, epochs=1).select("row.doc_id").distinct()
    return named.join(chosen, "doc_id", "left_semi").unionByName(unnamed)
