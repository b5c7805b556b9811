"""A counting Bloom filter stored as a DataFrame, so that it can scale to any size.

Inserting a value increments each of its counters. A value with any counter below 2 was inserted at
most once, so it is definitely unique; any other may be a duplicate. All counters for a value are in
one block of 64 (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007), so a lookup
takes a single join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

COUNTERS_PER_VALUE = 3
# Up to this load, the false positive rate (unique values flagged as duplicates) is about 1%.
VALUES_PER_BLOCK = 4
MAX_BROADCAST_BLOCKS = 1 << 22


@dataclass(frozen=True)
class CountingBloom:
    """A sketch stored as its non-zero ``counters``: ``block``, ``place`` (offset) and ``count``."""

    counters: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, digest_col: str, capacity: int) -> CountingBloom:
        """Build a sketch sized for ``capacity`` values from the 64-bit hashes in ``digest_col``.

        Each task pre-aggregates its own rows and the shuffle merges the partial sketches, so even
        a heavily skewed value costs only three counters per task.
        """
        num_blocks = 1 << (max(capacity - 1, 0) // VALUES_PER_BLOCK).bit_length()
        increments_df = df.selectExpr(
            f"{digest_col} & {num_blocks - 1} AS block",
            f"explode(array_distinct(array({', '.join(_counter_positions(digest_col))}))) AS place",
        )
        return cls(
            summarize(increments_df, ["block", "place"], count="count(*)"), num_blocks
        )

    def merge(self, other: CountingBloom) -> CountingBloom:
        """Merge two sketches, which must have been built with the same capacity."""
        if self.blocks != other.blocks:
            raise ValueError("only sketches of one size can be merged")
        union_df = self.counters.unionByName(other.counters)
        return CountingBloom(
            summarize(union_df, ["block", "place"], count="sum(count)"), self.blocks
        )

    def at_least(
        self, min_count: int, max_blocks: int = MAX_BROADCAST_BLOCKS
    ) -> BloomFilter:
        """Return a Bloom filter of the values inserted at least ``min_count`` times.

        A sketch with more than ``max_blocks`` blocks is shrunk by OR-ing its bitmasks together.
        This raises the false positive rate, but never causes false negatives.
        """
        num_blocks = min(self.blocks, 1 << max_blocks.bit_length() - 1)
        masks_df = summarize(
            self.counters.filter(f"count >= {min_count}"),
            [f"block & {num_blocks - 1} AS bloom_block"],
            bloom_mask="bit_or(shiftleft(1L, place))",
        )
        return BloomFilter(checkpointed(masks_df), num_blocks)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that is small enough to broadcast."""

    masks: DataFrame
    blocks: int

    def mark(self, df: DataFrame, digest_col: str, output_col: str) -> DataFrame:
        """Add a boolean column flagging digests that may be in the filter, without a shuffle."""
        mask_sql = " | ".join(
            f"shiftleft(1L, {position})" for position in _counter_positions(digest_col)
        )
        join_condition = expr(f"bloom_block = {digest_col} & {self.blocks - 1}")
        return df.join(broadcast(self.masks), join_condition, "left").selectExpr(
            "* EXCEPT (bloom_block, bloom_mask)",
            f"({mask_sql}) & ~coalesce(bloom_mask, 0L) = 0 AS {output_col}",
        )


def _counter_positions(digest_col: str) -> list[str]:
    """Return SQL for a digest's counter offsets. Uses the high bits, as low bits pick the block."""
    return [
        f"int(shiftright({digest_col}, {58 - 6 * i}) & 63)"
        for i in range(COUNTERS_PER_VALUE)
    ]
