"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree: domain, language, source. A token budget enters at the root, and every node
shares its part out to its children by weight. A child can use its own tokens a few times (epochs)
and no more; what it can't use goes to its siblings first. Only when all of them are full does the
rest stay with the parent's siblings, because a parent is never given more than its children hold.

Each leaf then takes its tokens from seeded epochs: all of its documents for every whole epoch, and
for the last one a prefix of a seeded order that ends exactly at the leaf's budget. The end of the
prefix is found digit by digit from sums, so no leaf is ever sorted, however many documents it has.

Everything is DataFrame operations. Only ids, source names and token counts are shuffled; the tree
has one row per leaf.

Defined results: null names count as one further name, ``(none)``. A null or empty text has no
tokens and comes with whole epochs only. Repeated rows are chosen independently of each other if
their ids differ. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.llm.tables import read, stored, with_row_key

LEVELS = ("domain", "lang", "source")
EPOCHS = 4
DAMPING = 0.7
SEED = 42
DIGITS = 3
BASE = 256


def source_domain() -> Column:
    """Sources whose names agree up to the first digit belong to one domain: src1, src10, src17."""
    return F.regexp_extract("source", r"^(\D*\d?)", 1)


def token_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parent: tuple[str, ...], amount: str) -> DataFrame:
    """Give every node its share of its parent's ``amount``, at most its ``capacity``.

    The shares are ``min(capacity, weight * level)`` with the one level that uses up the amount. In
    the order in which siblings fill up, it is the highest of: what is left after all earlier
    siblings are full, over the weight of the others.
    """
    siblings = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "name")
    earlier = siblings.rowsBetween(Window.unboundedPreceding, -1)
    others = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col(amount) - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
    level = F.max("_level").over(Window.partitionBy(*parent))
    return (
        nodes.withColumn("_level", left / F.sum("weight").over(others))
        .withColumn("amount", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * level)))
        .drop("_level")
    )


def leaf_budgets(
    leaves: DataFrame, levels: tuple[str, ...], weights: DataFrame | None, budget: int | None, epochs: int
) -> DataFrame:
    """``amount``, the tokens to take, for each leaf of the tree. ``leaves``: its names and ``tokens``."""
    named = leaves.where("tokens > 0").withColumn("_root", F.lit(1))
    total = F.lit(budget) if budget is not None else F.sum("tokens").over(Window.partitionBy("_root"))
    given = named.withColumn("_given", F.least(total, F.sum("tokens").over(Window.partitionBy("_root")) * epochs))
    for depth, level in enumerate(levels):
        parent = ("_root", *levels[:depth])
        nodes = given.groupBy(*parent, level).agg(F.sum("tokens").alias("tokens"), F.first("_given").alias("_given"))
        nodes = nodes.withColumns({"name": F.col(level), "capacity": F.col("tokens") * F.lit(float(epochs))})
        damped = F.pow(F.col("tokens").cast("double"), F.lit(DAMPING))
        if weights is None:
            nodes = nodes.withColumn("weight", damped)
        else:
            own = weights.where(F.col("level") == level).select("name", "weight")
            nodes = nodes.join(own, "name", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        shares = share_out(nodes, parent, "_given").select(*parent, level, "amount")
        given = given.drop("_given").join(shares, [*parent, level]).withColumnRenamed("amount", "_given")
    return given.select(*levels, "tokens", F.floor("_given").alias("amount"))


def prefix_ends(ordered: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Where each leaf's prefix ends: ``prefix``, a value of ``_order``, and ``need``, tokens from there.

    ``ordered`` has ``need``, the leaf's tokens to take from this order. Each round sums the tokens by
    the next digit and keeps the digit in which the prefix ends.
    """
    ends = None
    for place in range(DIGITS):
        digits = F.floor(F.col("_order") / BASE ** (DIGITS - 1 - place))
        rows = ordered.withColumn("_digits", digits)
        if ends is not None:
            known = ends.select(*levels, "prefix", F.col("need").alias("_rest"))
            rows = rows.join(known, list(levels)).where(F.floor(F.col("_digits") / BASE) == F.col("prefix"))
            rows = rows.drop("need", "prefix").withColumnRenamed("_rest", "need")
        sums = rows.groupBy(*levels, "need", "_digits").agg(F.sum("n_tokens").alias("tokens"))
        before = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("_digits")) - F.col("tokens")
        ends = (
            sums.withColumn("_before", before)
            .where((F.col("_before") < F.col("need")) & (F.col("need") <= F.col("_before") + F.col("tokens")))
            .select(*levels, F.col("_digits").alias("prefix"), (F.col("need") - F.col("_before")).alias("need"))
        )
    return ends


def mix_sources(
    documents: DataFrame,
    levels: tuple[str, ...] = LEVELS,
    weights: DataFrame | None = None,
    budget: int | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    keys: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row per document and epoch in which it is taken, with ``taken_tokens`` of its tokens.

    ``weights`` has ``level``, ``name`` and ``weight`` for nodes of the tree; others weigh 1. Without
    it, nodes weigh their tokens to the power ``DAMPING``, which lifts small sources towards large
    ones. ``budget`` is in tokens, by default as many as the documents have. Sums per leaf are exact.
    ``keys`` are the columns that name a document in the result, ``doc_id`` among them.
    """
    names = [F.coalesce(F.col(level).cast("string"), F.lit("(none)")).alias(level) for level in levels]
    measured = stored(documents.select(*keys, *names, token_count().alias("n_tokens")), "mixing-tokens")
    leaves = measured.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    plan = stored(leaf_budgets(leaves, levels, weights, budget, epochs), "mixing-budgets").select(
        *levels,
        F.floor(F.col("amount") / F.col("tokens")).alias("whole"),
        (F.col("amount") % F.col("tokens")).alias("need"),
    )
    order = F.pmod(F.xxhash64(F.lit(seed), "whole", "doc_id"), F.lit(BASE**DIGITS))
    ordered = measured.join(plan, list(levels)).withColumn("_order", order)
    ends = stored(prefix_ends(ordered.where("need > 0"), levels), "mixing-ends").withColumnRenamed("need", "_rest")
    cut = ordered.join(ends, list(levels), "left")
    whole = cut.where("whole > 0").select(
        *keys, *levels, F.explode(F.sequence(F.lit(0), F.col("whole").cast("int") - 1)).alias("epoch"),
        "n_tokens", F.col("n_tokens").alias("taken_tokens"),
    )
    last = cut.where("n_tokens > 0").withColumn("epoch", F.col("whole").cast("int"))
    before = last.where("_order < prefix").withColumn("taken_tokens", F.col("n_tokens"))
    running = F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("_order", *keys).rowsBetween(Window.unboundedPreceding, 0))
    at_end = (
        last.where("_order = prefix")
        .withColumn("taken_tokens", F.least("n_tokens", F.col("_rest") - running + F.col("n_tokens")))
        .where("taken_tokens > 0")
    )
    return reduce(DataFrame.unionByName, [whole, *(part.select(*whole.columns) for part in (before, at_end))])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and epochs that make up a mixture of all sources with damped weights."""
    return mix_sources(read(spark, folder, "documents").withColumn("domain", source_domain()))


def mixed_documents(documents: DataFrame, **settings: object) -> DataFrame:
    """The documents of a mixture with their own columns, once for every epoch that takes them.

    ``settings`` are those of ``mix_sources``. A document that ends a leaf's prefix stays whole.
    """
    keyed = with_row_key(documents, "mixing-rows")
    taken = mix_sources(keyed.withColumn("domain", source_domain()), keys=("doc_id", "_row"), **settings).select("_row")
    return keyed.join(taken, "_row").select(documents.columns)
