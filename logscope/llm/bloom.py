"""Blocked Bloom filter over a column, to sort out most rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a block (a cache line), and how many of them each key sets.
BLOCK, BITS = 512, 6


@dataclass(frozen=True)
class BlockedBloom:
    """Says of a key that it may be in the set, or that it surely isn't."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, bits_per_key: int = 12, max_bytes: int = 1 << 23) -> BlockedBloom:
        """Filter of the first column of ``keys``; NULLs are left out.

        The filter comes to the driver and goes to every task, so it never
        exceeds ``max_bytes``. Beyond that it only lets more other keys pass.
        """
        keys = keys.select(F.col(keys.columns[0]).alias("key")).where("key is not null")
        blocks = max(1, min(keys.count() * bits_per_key // BLOCK + 1, max_bytes * 8 // BLOCK))
        block, bits = _hashes(F.col("key"))
        bit = F.explode(F.array(*[F.shiftright(bits, 9 * i).bitwiseAND(BLOCK - 1) for i in range(BITS)]))
        words = (
            keys.select(F.pmod(block, F.lit(blocks)).alias("block"), bit.alias("bit"))
            .selectExpr("block * 8 + shiftright(bit, 6) AS word", "shiftleft(1L, cast(bit & 63 AS int)) AS mask")
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
            .toPandas()
        )
        filled = np.zeros(blocks * BLOCK // 64, np.int64)
        filled[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
        return cls(filled)

    def may_contain(self, key: Column) -> Column:
        """False for NULL and for nearly all keys outside the set."""
        words = self.words

        @F.arrow_udf("boolean")
        def test(blocks: pa.Array, bits: pa.Array) -> pa.Array:
            at = blocks.to_numpy(zero_copy_only=False) % (len(words) * 64 // BLOCK) * 8
            bits, found = bits.to_numpy(zero_copy_only=False), True
            for i in range(BITS):
                bit = bits >> 9 * i & BLOCK - 1
                found &= words[at + (bit >> 6)] >> (bit & 63) & 1 == 1
            return pa.array(found, pa.bool_())

        return test(*_hashes(key)) & key.isNotNull()


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))
