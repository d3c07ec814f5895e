"""As-of join: match each row to the version of its key in effect on the row's date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.operators.lookup import lookup_join
from slicehouse.scratch import materialize_with_metrics


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    valid_from_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the value columns of the key's latest version with `valid_from_col` <= `date_col`.

    The columns are null if no version matches. A key has at most one version per day, so its
    history fits in one sorted array. Each row joins to that array once and binary-searches it,
    whereas a range join would compare the row with every version.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    sorted_versions = F.sort_array(
        F.collect_list(F.struct(valid_from_col, *value_cols))
    )
    histories, metrics = materialize_with_metrics(
        versions.groupBy(key).agg(sorted_versions.alias("_history")),
        longest=F.max(F.size("_history")),
    )

    joined = lookup_join(df, histories, key, "left", keys_like=keys_like)
    joined = joined.withColumn("_at", F.lit(-1))
    for bit in reversed(range((metrics["longest"] or 0).bit_length())):
        next_index = f"_at + {2**bit}"
        step_expr = f"if(get(_history, {next_index}).`{valid_from_col}` <= `{date_col}`, {next_index}, _at)"
        joined = joined.withColumn("_at", F.expr(step_expr))
    version = F.get("_history", "_at")
    return joined.select(
        *df.columns, *(version[name].alias(name) for name in value_cols)
    )
