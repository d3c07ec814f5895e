"""CLI option definitions. Each command accepts the options that match its parameter names."""

from __future__ import annotations

import inspect
from argparse import ArgumentTypeError
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from fractions import Fraction
from typing import Any, TypeVar, get_type_hints

from pyspark.sql import SparkSession

from slicehouse.catalogue.csv_files import read_csv
from slicehouse.generators.orders import PROFILES
from slicehouse.queries import QUERIES, Query
from slicehouse.sources.database import Database, SalesDatabase, WarehouseDatabase
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.protocols import SalesSource, StagingLayer
from slicehouse.sources.warehouse import Warehouse
from slicehouse.staging.feeds import FEEDS, Feed
from slicehouse.streaming.jobs import STREAM_JOBS

Value = TypeVar("Value")


@dataclass(frozen=True)
class Option:
    """A CLI option's help text, parser and, for data locations, an opener run once Spark starts."""

    help: str
    parse: Callable[[str], Any] = str
    open: Callable[[SparkSession, str], Any] | None = None


def make_choice_parser(choices: Mapping[str, Value]) -> Callable[[str], Value]:
    """Return a parser that looks up a name in `choices`."""

    def parse_choice(name: str) -> Value:
        if name not in choices:
            raise ArgumentTypeError(f"{name!r} is not one of {', '.join(choices)}")
        return choices[name]

    return parse_choice


def moment(text: str) -> datetime:
    """Parse an ISO timestamp. Timezone-aware values, as passed by schedulers, become naive UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def feed_list(text: str) -> list[Feed]:
    """Parse comma-separated feed names into a deduplicated list of feeds."""
    return [make_choice_parser(FEEDS)(name) for name in dict.fromkeys(text.split(","))]


def count_or_share(text: str) -> int | Fraction:
    """Parse an integer count, or a fraction such as `0.1` or `1/10`."""
    return int(text) if text.isdecimal() else Fraction(text)


def assignments(text: str) -> dict[str, str]:
    """Parse comma-separated key-value pairs such as `first=2022-05-01,last=2022-05-31`."""
    return dict(pair.split("=") for pair in text.split(","))


# Parsers for the argument types used by the predefined queries.
ARGUMENT_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    int | None: int,
    int | Fraction: count_or_share,
    float: float,
    date: date.fromisoformat,
    datetime: moment,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split()],
}


def get_query_arguments(query: Query) -> dict[str, Callable[[str], Any]]:
    """Map each optional argument of a predefined query to its parser."""
    type_hints = get_type_hints(query)
    parameter_names = list(inspect.signature(query).parameters)
    return {name: ARGUMENT_PARSERS[type_hints[name]] for name in parameter_names[2:]}


def open_sales(spark: SparkSession, place: str) -> SalesSource:
    """Open the sales source at a JDBC URL or directory path."""
    if place.startswith("jdbc:"):
        database = _connect(SalesDatabase, spark, place, "spark.slicehouse.sales.")
        return replace(
            database,
            sequences=_get_conf_with_prefix(spark, "spark.slicehouse.sequences."),
        )
    return DataFolder(spark, place)


def open_warehouse_database(spark: SparkSession, url: str) -> Database:
    """Open the warehouse database at a JDBC URL."""
    return _connect(WarehouseDatabase, spark, url, "spark.slicehouse.warehouse.")


def open_staging(spark: SparkSession, place: str) -> StagingLayer:
    """Open the staging layer at a JDBC URL or in a warehouse directory."""
    if place.startswith("jdbc:"):
        return open_warehouse_database(spark, place)
    return Warehouse(spark, place)


def _get_conf_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    conf_items = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in conf_items
        if key.startswith(prefix)
    }


def _connect(
    database_cls: type[Database], spark: SparkSession, url: str, conf_prefix: str
) -> Database:
    """Configure a database connection from Spark conf, keeping passwords off the command line."""
    properties = _get_conf_with_prefix(spark, conf_prefix)
    num_connections = int(properties.pop("connections", database_cls.connections))
    return database_cls(spark, url, properties, num_connections)


OPTIONS = {
    "sales": Option("folder or JDBC address of the sales tables", open=open_sales),
    "staging": Option(
        "warehouse folder or JDBC address that holds staging", open=open_staging
    ),
    "warehouse": Option("root folder of the warehouse", open=Warehouse),
    "database": Option(
        "JDBC address of a warehouse database", open=open_warehouse_database
    ),
    "data": Option(
        "folder of exported tables, each called NAME.parquet", open=DataFolder
    ),
    "catalogue": Option(
        "the catalogue's CSV file, or a folder of such files", open=read_csv
    ),
    "editions": Option(
        "folder that holds a subfolder of CSV files for each state of a catalogue"
    ),
    "inbox": Option("folder with a subfolder of arriving Parquet files for each table"),
    "output": Option("folder to write the result to, which must not exist yet"),
    "day": Option("the day of the slice, as YYYY-MM-DD", date.fromisoformat),
    "first": Option("the first day, as YYYY-MM-DD", date.fromisoformat),
    "last": Option("the last day, as YYYY-MM-DD", date.fromisoformat),
    "cutoff": Option(
        "the first day whose slice stays whole, as YYYY-MM-DD", date.fromisoformat
    ),
    "until": Option("where the interval ends, if not at the next midnight", moment),
    "since": Option("when the summary was last brought up to date", moment),
    "run_time": Option("the time to stamp rows with (default: now, in UTC)", moment),
    "feeds": Option(
        f"feeds, separated by commas, out of {', '.join(FEEDS)}", feed_list
    ),
    "take_midnight": Option("let every feed take the rows stamped exactly at midnight"),
    "match_all_versions": Option(
        "insert a staged row once per stored version of its product"
    ),
    "profile": Option(
        f"the kind of baskets: {' or '.join(PROFILES)}", make_choice_parser(PROFILES)
    ),
    "count": Option("the number of orders", int),
    "size": Option(
        "a number of records, or a share of the available ones", count_or_share
    ),
    "share": Option("the share of customers to copy", float),
    "seed": Option("the same seed draws the same rows", int),
    "job": Option(f"one of {', '.join(STREAM_JOBS)}", make_choice_parser(STREAM_JOBS)),
    "once": Option("stop after the files that have arrived so far"),
    "name": Option("a ready-made query; see list-queries", make_choice_parser(QUERIES)),
    "arguments": Option(
        "the query's arguments, as NAME=VALUE separated by commas", assignments
    ),
}
