"""Deterministic random sampling."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.common import typed_literal

SEED = 42

_PROBABILITY_RESOLUTION = 10**9


class KeyedRandom:
    """Deterministic random value generator for the row identified by `key`.

    Each draw is a hash of the seed, the draw name and the key. Draws with different names are independent,
    and results are unaffected by row order, partitioning or task retries.
    """

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def bits(self, name: str, *extra_keys: Column) -> Column:
        return F.xxhash64(F.lit(f"{self._seed}:{name}"), *self._key, *extra_keys)

    def below(self, name: str, bound: Column | int) -> Column:
        """Return a random integer from 0 to `bound - 1`."""
        return F.pmod(self.bits(name), F.greatest(F.lit(bound), F.lit(1)))

    def between(self, name: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return (self.below(name, high - low + 1) + low).cast("int")

    def chance(self, name: str, probability: Column | float) -> Column:
        return (
            self.below(name, _PROBABILITY_RESOLUTION)
            < F.lit(probability) * _PROBABILITY_RESOLUTION
        )

    def one_of(self, name: str, options: Column) -> Column:
        """Return a random element of the `options` array, or null if the array is null or empty."""
        return F.get(options, self.below(name, F.array_size(options)).cast("int"))

    def weighted(self, name: str, weights: Mapping[str, int]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        buckets = [
            {"option": option, "end": end}
            for option, end in zip(weights, accumulate(weights.values()))
        ]
        draw = self.below(name, sum(weights.values()))
        candidates = F.filter(
            typed_literal(buckets, "array<struct<option:string,end:bigint>>"),
            lambda bucket: draw < bucket["end"],
        )
        return F.get(candidates, 0)["option"]

    def shuffled(self, name: str, options: Column) -> Column:
        """Return a random permutation of the `options` array."""
        keyed_options = F.transform(
            options,
            lambda option: F.struct(self.bits(name, option), option.alias("option")),
        )
        return F.sort_array(keyed_options)["option"]
