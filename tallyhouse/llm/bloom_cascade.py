"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives from
a known universe, the third the member keys that pass the second, and so on until a level has no
false positives (Larisch et al., IEEE S&P 2017). The size is proportional to the number of members
and grows only logarithmically with the universe.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Each level is a literal in the query plan. This is 16 MiB, enough for several million keys.
MAX_LEVEL_BITS = 1 << 27
# The first level's false positive budget is the larger of this and the number of member keys.
TOLERATED_KEYS = 1000
LATER_LEVEL_HASHES = 4


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal that is sent to the JVM as one string and constant-folded once."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<long>")


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter of size ``bits``, packed into the array literal ``longs``."""

    seed: int
    hashes: int
    bits: int
    longs: Column

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> "BloomLevel":
        """Build a filter for ``num_keys`` keys with false positive rate ``2 ** -num_hashes``."""
        num_bits = 64 * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        if num_bits > MAX_LEVEL_BITS:
            raise ValueError(
                f"{num_keys} keys are too many for one cascade; split the list"
            )
        bitmasks = dict(
            keys.select(
                F.explode(
                    F.array(*_probes(F.col("key"), seed, num_hashes, num_bits))
                ).alias("bit")
            )
            .groupBy(F.shiftright("bit", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
            .collect()
        )
        return cls(
            seed,
            num_hashes,
            num_bits,
            long_array(bitmasks.get(i, 0) for i in range(num_bits // 64)),
        )

    def passes(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            return (
                F.getbit(self.longs[F.shiftright(bit, 6)], (bit % 64).cast("int")) == 1
            )

        return F.forall(
            F.array(*_probes(key, self.seed, self.hashes, self.bits)), is_set
        )


def _probes(key: Column, seed: int, num_hashes: int, num_bits: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(seed << 8 | probe), key), num_bits)
        for probe in range(num_hashes)
    ]


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys from a known universe."""

    levels: list[BloomLevel]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build from two DataFrames with a string ``key``, ignoring duplicates and nulls."""
        encoded = materialize(members.select("key").dropna().distinct())
        num_keys = encoded.count()
        if not num_keys:
            return cls([])
        universe = universe.select("key").dropna()
        num_hashes = math.ceil(
            math.log2(max(universe.count() / max(num_keys, TOLERATED_KEYS), 2))
        )
        levels = [BloomLevel.of(encoded, num_keys, num_hashes, seed=0)]
        positives = universe.filter(levels[0].passes(F.col("key"))).distinct()
        false_positives = materialize(positives.join(encoded, "key", "anti"))
        while num_keys := false_positives.count():
            levels.append(
                BloomLevel.of(
                    false_positives, num_keys, LATER_LEVEL_HASHES, seed=len(levels)
                )
            )
            encoded, false_positives = false_positives, materialize(
                encoded.filter(levels[-1].passes(F.col("key")))
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. Keys outside the universe may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member
