"""Transformations on product versions, which are unique per id and `execution_date`.

Staged rows are first deduplicated with an aggregation, so each window partition holds at most one
row per calendar day, regardless of how often an id was staged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slicehouse.functions.dates import day_of
from slicehouse.operators.latest import get_latest_per_key
from slicehouse.sources.schemas import PRODUCT_ATTRIBUTES

ATTRIBUTES = tuple(PRODUCT_ATTRIBUTES.names)


def version_window(key: str = "id") -> WindowSpec:
    """Return a window partitioned by `key` and ordered by `execution_date`."""
    return Window.partitionBy(key).orderBy("execution_date")


def derive_valid_to(key: str = "id") -> Column:
    """Derive `valid_to` as the day before the next version starts, or null if there is none."""
    return F.date_sub(F.lead("valid_from").over(version_window(key)), 1)


def to_versions(staged: DataFrame) -> DataFrame:
    """Convert each staged row to a version that is valid from its `last_update` date.

    `staged_dttm` is the time the row was processed in staging.
    """
    return staged.select(
        "id",
        "execution_date",
        *ATTRIBUTES,
        "last_update",
        day_of("last_update").alias("valid_from"),
        F.col("processed_dttm").alias("staged_dttm"),
    )


def deduplicate_staged_versions(staged: DataFrame) -> DataFrame:
    """Keep the last processed version per id and slice, counting input rows in `staged_rows`."""
    key = ["id", "execution_date"]
    return get_latest_per_key(
        to_versions(staged), key, ["staged_dttm"], staged_rows=F.count("*")
    )


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Add `valid_to` as if the slices had been loaded sequentially in date order."""
    return versions.withColumn("valid_to", derive_valid_to())


def get_effective_periods(versions: DataFrame) -> DataFrame:
    """Return the versions that ever take effect, each for the period [`valid_from`, `replaced_on`).

    Late reruns of a slice can make validity periods overlap. On any date, the latest slice takes
    precedence among the versions that have already started, so effective periods never overlap.
    `replaced_on` is null for the current version.
    """
    newest_first = Window.partitionBy("id").orderBy(F.desc("execution_date"))
    later_slices = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    periods = versions.withColumn("replaced_on", F.min("valid_from").over(later_slices))
    return periods.filter(in_force_on(F.col("valid_from")))


def in_force_on(day: Column) -> Column:
    """Return whether a row from `get_effective_periods` is in effect on `day`."""
    return (F.col("valid_from") <= day) & (
        F.isnull("replaced_on") | (day < F.col("replaced_on"))
    )


def as_of(versions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the version of each product in effect on each `snapshot_date` in `days`."""
    snapshot_dates = F.filter(F.lit(sorted(set(days))).cast("array<date>"), in_force_on)
    return get_effective_periods(versions).select(
        F.explode(snapshot_dates).alias("snapshot_date"),
        "id",
        *ATTRIBUTES,
        "valid_from",
        "execution_date",
    )


def is_new_or_changed(attributes: Sequence[str], key: str = "id") -> Column:
    """Return whether a version is its key's first or differs (null-safe) from the previous one."""
    state = F.struct(*attributes)
    return ~state.eqNullSafe(F.lag(state).over(version_window(key)))


def compact_versions(versions: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged versions, counting them in `merged_versions`."""
    flagged = versions.withColumns(
        {
            "changed": is_new_or_changed(ATTRIBUTES),
            "number": F.row_number().over(version_window()),
            "all_versions": F.count("*").over(Window.partitionBy("id")),
        }
    )
    next_change_number = F.coalesce(
        F.lead("number").over(version_window()), F.col("all_versions") + 1
    )
    return flagged.filter("changed").select(
        "id",
        "execution_date",
        *ATTRIBUTES,
        "valid_from",
        derive_valid_to().alias("valid_to"),
        (next_change_number - F.col("number")).alias("merged_versions"),
    )


def get_attribute_changes(versions: DataFrame) -> DataFrame:
    """Return one row for each attribute that changed between consecutive versions."""
    with_previous = versions.withColumn(
        "before", F.lag(F.struct(*ATTRIBUTES)).over(version_window())
    )
    comparisons = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col("last_update").alias("changed_at"),
            F.col("before")[attribute].alias("old_value"),
            F.col(attribute).alias("new_value"),
        )
        for attribute in ATTRIBUTES
    ]
    return (
        with_previous.filter(F.isnotnull("before"))
        .select("id", "execution_date", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_invalid_periods(dimension: DataFrame) -> DataFrame:
    """Return versions that end before they start or overlap a non-inverted version of the same id.

    With an id's periods sorted by start date, a period overlaps another if and only if an earlier
    one extends into it or it extends into the next. This avoids a self-join.
    """
    start = F.col("valid_from")
    end = F.coalesce("valid_to", F.lit(date.max))
    period_window = Window.partitionBy("id", "inverted").orderBy(
        "valid_from", "execution_date"
    )
    overlaps_earlier = (
        F.max(end).over(period_window.rowsBetween(Window.unboundedPreceding, -1))
        >= start
    )
    overlaps_next = F.lead(start).over(period_window) <= end
    problem = F.when(F.col("inverted"), "inverted").when(
        overlaps_earlier | overlaps_next, "overlapping"
    )
    return (
        dimension.withColumn("inverted", end < start)
        .select(
            "id", "execution_date", "valid_from", "valid_to", problem.alias("problem")
        )
        .filter(F.isnotnull("problem"))
    )


def compute_daily_growth(dimension: DataFrame) -> DataFrame:
    """Count the versions inserted and closed by each daily load, and the resulting dimension size.

    A version with a non-null `valid_to` counts as closed by the load of the next version.
    """
    previous_version = F.lag(F.struct("valid_to")).over(version_window())
    daily_counts = (
        dimension.select("execution_date", previous_version.alias("before"))
        .groupBy("execution_date")
        .agg(
            F.count("*").alias("inserted"),
            F.count("before.valid_to").alias("closed"),
            F.count_if(F.isnull("before")).alias("new_ids"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("execution_date")
    net_opened = F.col("inserted") - F.col("closed")
    return daily_counts.withColumns(
        {
            "total_rows": F.sum("inserted").over(cumulative_window),
            "open_rows": F.sum(net_opened).over(cumulative_window),
        }
    )


def compute_daily_assortment(
    versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the products per category on each day from `start_date` through `end_date`.

    Each period contributes +1 when it starts and -1 when it is replaced. A running sum of these
    deltas avoids exploding to one row per product and day.
    """
    events = F.stack(F.lit(2), "valid_from", F.lit(1), "replaced_on", F.lit(-1))
    daily_deltas = (
        get_effective_periods(versions)
        .select("category", events.alias("day", "step"))
        .filter(F.col("day") <= end_date)
        .groupBy("category", F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(F.sum("step").alias("step"))
    )
    category_window = Window.partitionBy("category").orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "product_count": F.sum("step").over(category_window),
            "through": F.coalesce(
                F.date_sub(F.lead("day").over(category_window), 1), F.lit(end_date)
            ),
        }
    )
    return running_counts.filter(F.col("product_count") > 0).select(
        F.explode(F.sequence("day", "through")).alias("report_date"),
        "category",
        "product_count",
    )
