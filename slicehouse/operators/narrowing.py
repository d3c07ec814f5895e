"""Filter a large table to the ids a job needs before it is shuffled."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.scratch import materialize_with_metrics, release
from slicehouse.session import is_small

# Maximum number of ranges to broadcast, at one bigint each.
MAX_RANGES = 2_000_000


@dataclass(frozen=True)
class IdRanges:
    """A broadcastable set of `ranges`, each spanning 2 ** `shift` ids, all within `bounds`.

    Ranges stay selective because ids are assigned over time, so a day's changes are clustered.
    The exact `ids` are materialized too, so a job that filters several tables can compute the
    ranges once and pass them in place of the ids.
    """

    key: str
    ids: DataFrame
    ranges: DataFrame
    shift: int
    bounds: tuple[int, int]

    @classmethod
    def covering(
        cls, target_ids: DataFrame, key: str, most: int = MAX_RANGES
    ) -> IdRanges:
        """Cover the bigint `key` of `target_ids` with up to `most` ranges, exact if the ids fit."""
        ids = target_ids
        for shift in count(0, 3):
            ranges, metrics = materialize_with_metrics(
                ids.select(F.shiftright(key, shift).alias("_range")).distinct(),
                count=F.count("*"),
                first=F.coalesce(F.min("_range"), F.lit(0)),
                last=F.coalesce(F.max("_range"), F.lit(0)),
            )
            if shift == 0:
                ids = ranges.toDF(key)
            if metrics["count"] <= most:
                break
            if shift > 0:
                release(ranges)
        bounds = metrics["first"] << shift, (metrics["last"] + 1 << shift) - 1
        return cls(key, ids, ranges, shift, bounds)

    @property
    def are_exact(self) -> bool:
        """Whether each range is a single id, so that there are no false positives."""
        return self.shift == 0

    def inside(self, df: DataFrame) -> DataFrame:
        """Return rows within any range. The bounds filter is pushed down to allow file skipping."""
        return self._joined(
            df.filter(F.col(self.key).between(*self.bounds)), "left_semi"
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return rows outside all ranges."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        in_range = F.shiftright(self.key, self.shift) == F.col("_range")
        return df.join(F.broadcast(self.ranges), in_range, how)


def prefilter_by_id_ranges(
    df: DataFrame, target_ids: DataFrame | IdRanges, key: str, most: int = MAX_RANGES
) -> DataFrame:
    """Filter `df` to `target_ids` on bigint `key` without a shuffle. May keep false positives."""
    if isinstance(target_ids, IdRanges):
        return target_ids.inside(df)
    ids = target_ids.select(key)
    if is_small(ids):
        return df.join(F.broadcast(ids.distinct()), key, "left_semi").select(
            *df.columns
        )
    return IdRanges.covering(ids, key, most).inside(df)


def semi_join_ids(
    df: DataFrame, target_ids: DataFrame | IdRanges, key: str
) -> DataFrame:
    """Semi-join `df` to `target_ids` on bigint `key`, prefiltering to minimize the shuffle."""
    if isinstance(target_ids, IdRanges):
        ranges = target_ids
    elif is_small(target_ids.select(key)):
        return prefilter_by_id_ranges(df, target_ids, key)
    else:
        ranges = IdRanges.covering(target_ids, key)
    candidates = prefilter_by_id_ranges(df, ranges, key)
    if ranges.are_exact:
        return candidates
    return candidates.join(ranges.ids, key, "left_semi").select(*df.columns)


def anti_join_keys(df: DataFrame, keys: DataFrame | IdRanges) -> DataFrame:
    """Anti-join `df` to `keys` with minimal shuffling. The first key column must be a bigint."""
    if isinstance(keys, IdRanges):
        ranges, excluded_keys = keys, keys.ids
    elif is_small(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    else:
        ranges = IdRanges.covering(keys, keys.columns[0])
        excluded_keys = keys.distinct()
    if ranges.are_exact and excluded_keys.columns == [ranges.key]:
        return ranges.outside(df)
    unmatched_in_range = ranges.inside(df).join(
        excluded_keys, excluded_keys.columns, "left_anti"
    )
    return ranges.outside(df).unionByName(unmatched_in_range)
