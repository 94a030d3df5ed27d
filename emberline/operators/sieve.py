"""A split-block Bloom filter built from SQL functions, for key sets too large to broadcast.

Each key sets one bit in each word of one block (Putze, Sanders and Singler, 2007). Blocks are rows
of a DataFrame, so an aggregation builds the filter and a broadcast join probes it in generated code.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from emberline.sources.scratch import materialize

# These give false positive rates of about 0.1% and 31%, respectively.
TARGET_BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 4

_HASH, _BLOCK = "_sieve_hash", "_sieve_block"
_WORD_COLUMNS = [f"_sieve_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# A block's words, plus overhead for its index, null bitmap and entry in the join's hash table.
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS) + 32


@dataclass(frozen=True)
class BloomFilter:
    """Tests key membership with no false negatives and a low false positive rate."""

    keys: StructType
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, max_bytes: int) -> Self | None:
        """Build a filter within `max_bytes`, or return None if it would give too many false positives."""
        max_blocks = max_bytes // _BLOCK_BYTES
        if max_blocks < 1:
            return None
        n_keys = max(keys_df.count(), 1)
        if max_blocks * _BLOCK_BITS < n_keys * MIN_BITS_PER_KEY:
            return None
        n_blocks = min(max_blocks, ceil(n_keys * TARGET_BITS_PER_KEY / _BLOCK_BITS))
        word_exprs = (
            bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        )
        blocks_df = (
            _with_hash_and_block(keys_df, keys_df.schema, n_blocks)
            .groupBy(_BLOCK)
            .agg(*word_exprs)
        )
        return cls(keys_df.schema, materialize(blocks_df), n_blocks)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        hashed_df = _with_hash_and_block(df, self.keys, self.n_blocks)
        joined_df = hashed_df.join(broadcast(self.blocks), _BLOCK, "left")
        bit_checks = (
            col(word).bitwiseAND(_bit_mask(i)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        )
        might_match = reduce(and_, bit_checks, col(_WORD_COLUMNS[0]).isNotNull())
        temp_cols = [_HASH, _BLOCK, *_WORD_COLUMNS]
        return joined_df.filter(might_match).drop(*temp_cols), joined_df.filter(
            ~might_match
        ).drop(*temp_cols)


def _with_hash_and_block(
    df: DataFrame, key_schema: StructType, n_blocks: int
) -> DataFrame:
    # Cast first: equal numbers of different widths match in a join but hash differently.
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    block_index = pmod(xxhash64(_HASH), lit(n_blocks))
    return df.withColumn(_HASH, key_hash).withColumn(_BLOCK, block_index)


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright({_HASH}, {6 * word_index}) & 63))")
