"""A blocked Bloom filter of bounded size, built by Spark and small enough to go to every task.

Each entry sets bits within one block of 256 bits, so a look-up touches one place in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: The filter takes two bytes for each entry, but no more than this.
MOST_FILTER_BYTES = 32_000_000
BLOCK_WORDS = 8
BITS_SET = 8


def _bits(value: Column) -> Column:
    """The bits of a block that an entry sets."""
    return F.transform(F.sequence(F.lit(0), F.lit(BITS_SET - 1)), lambda k: F.pmod(F.xxhash64(value, k), F.lit(32 * BLOCK_WORDS)))


def build_filter(entries: DataFrame, most_bytes: int = MOST_FILTER_BYTES) -> np.ndarray:
    """The filter of a column ``hash`` of 64-bit hashes: one row of 32-bit words for each block."""
    blocks = int(min(most_bytes, 2 * entries.count() + 64) // (4 * BLOCK_WORDS))
    words = (entries.select(F.pmod("hash", F.lit(blocks)).alias("block"), F.explode(_bits(F.col("hash"))).alias("bit"))
             .groupBy("block", F.floor(F.col("bit") / 32).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 32))")).alias("bits")).toArrow())
    table = np.zeros((blocks, BLOCK_WORDS), np.uint32)
    table[words["block"].to_numpy(), words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return table


def places(value: Column, table: np.ndarray) -> tuple[Column, Column]:
    """The block of a hash in the filter and the bits that it would have set there."""
    return F.pmod(value, F.lit(len(table))), _bits(value)


def holds(table: np.ndarray, blocks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether all bits are set, for each block; ``bits`` has ``BITS_SET`` numbers for each."""
    chosen = bits.reshape(-1, BITS_SET)
    words = np.take_along_axis(table[blocks], chosen >> 5, axis=1)
    return ((words >> (chosen & 31).astype(np.uint32)) & 1).all(axis=1)


def may_contain(table: np.ndarray, rows: DataFrame, value: Column) -> Column:
    """Whether the filter may hold a hash of ``rows``; it never denies one that it holds."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(block: pd.Series, bits: pd.Series) -> pd.Series:
        return pd.Series(holds(shared.value, block.to_numpy(), np.array(bits.to_list(), np.int64)))

    return test(*places(value, table))
