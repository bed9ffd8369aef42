"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a document belongs to the first point
clockwise of its own hash. Chance would leave shards uneven, so each has a fixed capacity just above
the mean number of bytes: what overflows a full shard continues clockwise to the next one with room.
Balance is then guaranteed, and another number of shards moves few documents.

The ring is dealt out in ``ARCS`` equal arcs, the unit that overflows. The driver sees one size per
arc, a number that is the same for any table, and Spark does everything that grows with it: summing
the arcs, placing the documents, and numbering them inside each arc.

Defined results: a null text counts like an empty one, and documents with equal ids and texts are
placed side by side. Additional columns pass through. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.llm.tables import read
from roundlens.llm.text_arrays import mix

SHARDS = 24
VIRTUAL_NODES = 256
ARC_BITS = 16
ARCS = 1 << ARC_BITS
HEADROOM = 0.001


def document_size() -> Column:
    """Bytes a document takes in a shard: its text and an 8-byte length."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard of each.

    A shard's positions depend on its number alone, so a further shard leaves the others in place.
    """
    owner = np.repeat(np.arange(shards), virtual_nodes)
    position = mix((owner * virtual_nodes + np.tile(np.arange(virtual_nodes), shards) + 1).astype(np.uint64))
    order = np.argsort(position)
    return position[order], owner[order]


def assign_arcs(sizes: np.ndarray, shards: int, headroom: float = HEADROOM) -> np.ndarray:
    """The shard of every arc. ``sizes``: bytes per arc, in ring order.

    Large arcs are placed first, so that small ones fill what is left. An arc that fits nowhere goes
    to the emptiest shard.
    """
    position, owner = ring(shards)
    middle = (np.arange(len(sizes), dtype=np.uint64) * np.uint64(2) + np.uint64(1)) << np.uint64(63 - ARC_BITS)
    home = np.searchsorted(position, middle) % len(owner)
    capacity = sizes.sum() / shards * (1 + headroom)
    load, result = np.zeros(shards), owner[home]
    for arc in np.argsort(-sizes, kind="stable"):
        if not sizes[arc]:
            break
        tried, at = set(), home[arc]
        while len(tried) < shards and load[owner[at]] + sizes[arc] > capacity:
            tried.add(owner[at])
            at = (at + 1) % len(owner)
        result[arc] = owner[at] if len(tried) < shards else load.argmin()
        load[result[arc]] += sizes[arc]
    return result


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``shard`` and ``slot``, the document's gapless position in its shard."""
    position = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    placed = documents.withColumns(
        {"_position": position, "_arc": F.shiftrightunsigned(position, 64 - ARC_BITS), "_size": document_size()}
    )
    totals = placed.groupBy("_arc").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).toPandas()
    arcs = pd.DataFrame({"_arc": np.arange(ARCS), "size": 0, "rows": 0}).set_index("_arc")
    arcs.loc[totals["_arc"], ["size", "rows"]] = totals[["size", "rows"]].to_numpy()
    arcs["shard"] = assign_arcs(arcs["size"].to_numpy(), shards)
    arcs["_before"] = arcs.groupby("shard")["rows"].cumsum() - arcs["rows"]
    plan = documents.sparkSession.createDataFrame(
        arcs.loc[arcs["rows"] > 0, ["shard", "_before"]].reset_index(), "_arc long, shard int, _before long"
    )
    in_arc = Window.partitionBy("_arc").orderBy("_position", "doc_id")
    return (
        placed.join(F.broadcast(plan), "_arc")  # one row per arc, ARCS at most
        .withColumn("slot", F.col("_before") + F.row_number().over(in_arc) - 1)
        .drop("_arc", "_position", "_size", "_before")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    sized = read(spark, folder, "documents").select(
        "doc_id",
        "text",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_documents(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
