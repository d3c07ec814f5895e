"""Deterministic, hash-based random values.

Each value is a hash of the seed, a salt naming its purpose, and the row key. Unlike `rand(seed)`,
the result is independent of row order and partitioning, and is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each swap-or-not round halves the probability that two positions remain the same distance apart.
# The shuffle runs one round per bit of the size, plus this many extra rounds.
EXTRA_SHUFFLE_STEPS = 6


@dataclass(frozen=True)
class KeyedRandom:
    """Generator of independent random values for rows identified by the `key` columns."""

    seed: int
    key: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return 64 uniformly distributed bits."""
        return F.xxhash64(F.lit(self.seed).cast("bigint"), F.lit(salt), *self.key)

    def between(self, salt: str, low: int, high: int | Column) -> Column:
        """Return a uniform random integer from `low` to `high`, inclusive."""
        return F.pmod(self.bits(salt), F.lit(high - low + 1)) + low

    def nearest(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform value rounded to the nearest integer; endpoints are half as likely."""
        return F.shiftright(self.between(salt, 1, 2 * (high - low)), 1) + low

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Return one of `values`, chosen uniformly at random."""
        return F.element_at(
            F.lit(list(values)), self.between(salt, 1, len(values)).cast("int")
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return F.shiftrightunsigned(self.bits(salt), 11) < int(probability * 2**53)

    def shuffled(self, salt: str, position: Column, size: int) -> Column:
        """Map `position` through a per-key random permutation of 0 to `size` - 1.

        The mapping is one-to-one, so positions 0 to k - 1 give a sample without replacement whose
        elements can be computed independently in any task. Implements the swap-or-not shuffle of
        Hoang, Morris and Rogaway (2012).
        """

        def swap_or_not(index: Column, round_key: Column) -> Column:
            partner = F.pmod(F.shiftright(round_key, 1) - index, F.lit(size))
            should_swap = F.xxhash64(round_key, F.greatest(index, partner)) < 0
            return F.when(should_swap, partner).otherwise(index)

        base_seed = F.shiftright(self.bits(salt), 1)
        round_seeds = F.sequence(
            base_seed + 1, base_seed + size.bit_length() + EXTRA_SHUFFLE_STEPS
        )
        # Start with a random rotation so the output for any single position is exactly uniform.
        rotated = F.pmod(base_seed + position, F.lit(max(size, 1)))
        return F.aggregate(
            F.transform(round_seeds, lambda seed: F.xxhash64(seed)),
            rotated,
            swap_or_not,
        )
