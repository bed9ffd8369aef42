"""A fixed-size filter of 64-bit hashes, to leave out rows before they are shuffled for a join.

The filter is one bit per hash value modulo its size. It never misses a member, and passes some
others, which the join behind it sorts out. Its size is fixed, so it can be sent to every task
whatever the table's size; with very many members it only passes more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


class HashFilter:
    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @classmethod
    def of(cls, frame: DataFrame, column: str | Column) -> HashFilter:
        """Collect the filter of a column of hashes: at most ``2 ** (FILTER_BITS - 6)`` numbers."""
        frame = frame.select((F.col(column) if isinstance(column, str) else column).alias("hash"))
        place = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
        bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
        found = frame.groupBy(F.shiftright(place, 6).alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
        blocks = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        known = found.dropna()
        blocks[known["block"].to_numpy(np.int64)] = known["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that are surely no members."""
        place = hashes.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
        return (self.blocks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def only_members(frame: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """``frame`` without most rows whose integer ``column`` isn't in ``members``, without a shuffle."""
    held = HashFilter.of(members, column)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(column)
            known = pa.array(held.may_hold(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))
            yield batch.filter(pc.and_(known, ids.is_valid()))

    return frame.mapInArrow(work, frame.schema)
