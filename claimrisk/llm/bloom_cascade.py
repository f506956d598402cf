"""A Bloom filter cascade (Larisch et al., 2017): exact membership tests for every key of a known universe.

The first level contains the member keys. The second contains the first level's false positives from the universe,
the third the member keys that are false positives of the second, and so on until a level has no false positives. A key
is a member if it passes an odd number of consecutive levels. The filters are built with Spark aggregations, and the
membership test is a plain column expression: it needs no join, shuffle or Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.runtime.scratch import TemporaryTables

# Maximum false positive rate of each level.
LEVEL_FALSE_POSITIVE_RATE = 1 / 16
# Maximum number of hash functions per level. Beyond this, a lower false positive rate is reached by adding bits.
MAX_PROBES = 8
# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_BITMAP_BYTES = 4096


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter with ``probes`` hash functions, seeded by its ``depth`` in the cascade."""

    depth: int
    probes: int
    bits: bytearray

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, fpp: float, depth: int) -> BloomLevel:
        """Build a filter over the ``num_keys`` values in column ``key``, with false positive probability ``fpp``."""
        probes = min(MAX_PROBES, math.ceil(-math.log2(fpp)))
        level = cls(
            depth,
            probes,
            bytearray(
                math.ceil(num_keys * probes / -math.log1p(-(fpp ** (1 / probes))) / 8)
            ),
        )
        bits = keys.select(
            F.explode(
                F.transform(
                    level._probes, lambda probe: level._bit(F.col("key"), probe)
                )
            )
        )
        bitmaps = bits.toDF("bit").groupBy(
            F.expr(f"bit div {8 * _BITMAP_BYTES} * {_BITMAP_BYTES}")
        )
        for offset, bitmap in bitmaps.agg(
            F.bitmap_construct_agg(F.col("bit") % (8 * _BITMAP_BYTES))
        ).collect():
            level.bits[offset : offset + _BITMAP_BYTES] = bitmap[
                : len(level.bits) - offset
            ]
        return level

    def passes(self, key: Column) -> Column:
        """Return whether all of the key's bits are set."""

        def is_set(bit: Column) -> Column:
            byte = F.substr(
                F.lit(self.bits), F.shiftright(bit, 3).cast("int") + 1, F.lit(1)
            )
            return (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return F.forall(self._probes, lambda probe: is_set(self._bit(key, probe)))

    @property
    def _probes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.probes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.depth), probe, key), F.lit(8 * len(self.bits))
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternate between member keys and false positives."""

    levels: list[BloomLevel]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade that separates ``members`` from the rest of ``universe``; both have one column, ``key``.

        The cascade takes a few bytes per member, so the caller must bound their number. The universe may be of any
        size and contain duplicates: it is scanned once, and only the keys that pass the first level are shuffled.
        ``universe_size`` need only be a rough upper bound. It affects the size of the cascade, never its results.
        """
        with TemporaryTables(members.sparkSession) as tables:
            level_keys = tables.store(members.distinct())
            if not (count := level_keys.count()):
                return cls([])
            # Size the first level to produce no more false positives than there are members.
            levels = [
                BloomLevel.of(
                    level_keys,
                    count,
                    min(LEVEL_FALSE_POSITIVE_RATE, count / max(universe_size, 1)),
                    0,
                )
            ]
            false_positives = tables.store(
                universe.where(levels[0].passes(F.col("key")))
                .distinct()
                .subtract(level_keys)
            )
            while count := false_positives.count():
                levels.append(
                    BloomLevel.of(
                        false_positives, count, LEVEL_FALSE_POSITIVE_RATE, len(levels)
                    )
                )
                level_keys, false_positives = false_positives, tables.store(
                    level_keys.where(levels[-1].passes(F.col("key")))
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Exact for members and keys in the universe, undefined for others."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
