"""Skew-aware joins for keys with hot values, such as a best-selling product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.salting import HotKeys
from slicehouse.session import is_small, repartition_if_large


def select_with_key_alias(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select `id`, aliased to the foreign key name `key`, followed by `columns`."""
    return df.select(F.col("id").alias(key), *columns)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has few rows per `key`, handling skew in the join key.

    `lookup_df` is broadcast if it is within the session's broadcast threshold. Otherwise both sides
    are shuffled, with a partition count that scales with `df`. Hot keys are salted in `df` and
    their lookup rows are replicated once per salt.

    `how` is inner, left, left_semi or left_anti, and `where` is an extra join condition. If `df` is
    expensive to compute, pass a cheaper DataFrame with the same hot keys as `keys_like` to sample
    that instead.
    """
    join_condition = F.col(key) == F.col("_key")
    if where is not None:
        join_condition &= where

    if is_small(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        hot_keys = HotKeys.of(df if keys_like is None else keys_like, key)
        left_keys, right_keys = [key], [key]
        if hot_keys.salts:
            df = hot_keys.with_one_salt(df, "_salt")
            lookup_df = hot_keys.with_every_salt(lookup_df, "_copy")
            join_condition &= F.col("_salt") == F.col("_copy")
            left_keys = [key, "_salt"]
            right_keys = [key, "_copy"]
        df = repartition_if_large(df, hot_keys.row_count, *left_keys)
        lookup_df = repartition_if_large(lookup_df, hot_keys.row_count, *right_keys)
    joined = df.join(lookup_df.withColumnRenamed(key, "_key"), join_condition, how)
    return joined.drop("_key", "_salt", "_copy")


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on either or both sides.

    Hot keys are salted in two dimensions: `_row` splits `left` and `_column` splits `right`.
    A few input rows can produce many matches, so keys are counted in full rather than sampled.
    """
    if is_small(right):
        return left.join(F.broadcast(right), key)
    hot_left, hot_right = (HotKeys.of(side, key, sample=1.0) for side in (left, right))
    left = hot_right.with_every_salt(hot_left.with_one_salt(left, "_row"), "_column")
    right = hot_left.with_every_salt(hot_right.with_one_salt(right, "_column"), "_row")
    return left.join(right, [key, "_row", "_column"]).drop("_row", "_column")
