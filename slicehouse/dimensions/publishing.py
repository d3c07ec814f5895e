"""Sync the product dimension to a replica in another warehouse folder or a database."""

from __future__ import annotations

import logging
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicehouse.dimensions.versions import ATTRIBUTES
from slicehouse.scratch import materialize_with_metrics
from slicehouse.sources.database import Database, Insert
from slicehouse.sources.journal import upsert
from slicehouse.sources.schemas import PRODUCT_VERSION, conform_to_schema
from slicehouse.sources.tables import partition_by_month
from slicehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERSION_KEY = ["id", "execution_date"]
# The load timestamp is replicated but excluded from change detection.
COMPARED_COLUMNS = ("sk", *ATTRIBUTES, "valid_from", "valid_to")


class Replica(Protocol):
    """A target table for the published dimension, created on first use."""

    def read(self) -> DataFrame:
        """Return the versions in the replica."""

    def change(self, stale_rows: DataFrame, new_rows: DataFrame) -> None:
        """Atomically delete the versions matching `stale_rows` by key and insert `new_rows`."""


class FolderReplica:
    """A replica in a warehouse folder. Completes any interrupted commit on initialization."""

    def __init__(
        self, warehouse: Warehouse, name: str = "dds.published_products"
    ) -> None:
        partitioning = partition_by_month("ended_in", "valid_to", missing="open")
        self._table = warehouse.partitioned_table(
            name, PRODUCT_VERSION, partitioning, VERSION_KEY
        )
        self._journal = warehouse.journal(self._table.name, self._table)

    def read(self) -> DataFrame:
        """Return the versions in the replica."""
        return self._table.read()

    def change(self, stale_rows: DataFrame, new_rows: DataFrame) -> None:
        """Rewrite only the partitions containing `stale_rows`, and append `new_rows`."""
        partitions = self._table.partitions_of(stale_rows)
        self._journal.commit(upsert(self._table, new_rows, partitions, keys=stale_rows))


class DatabaseReplica:
    """A replica in a database table, updated in a single transaction."""

    def __init__(self, database: Database, name: str = "dds.products") -> None:
        self._database, self._name = database, name
        database.create_if_absent(name, PRODUCT_VERSION)

    def read(self) -> DataFrame:
        """Return the versions in the replica."""
        return self._database.read(self._name, PRODUCT_VERSION)

    def change(self, stale_rows: DataFrame, new_rows: DataFrame) -> None:
        """Apply the changes, uploading only `new_rows` and the keys of `stale_rows`."""
        rows = conform_to_schema(new_rows, PRODUCT_VERSION)
        self._database.commit(
            Insert(self._name, rows, replacing=stale_rows.select(*VERSION_KEY))
        )


def publish(dimension: DataFrame, replica: Replica) -> DataFrame:
    """Sync `replica` with `dimension` by writing only the differences, and return them.

    Each returned version has an `action`: insert, update or delete. Deletes contain only the key.
    The diff is computed against the replica itself, so it also catches up on missed syncs.
    """
    replica_versions = replica.read().groupBy(*VERSION_KEY)
    replica_versions = replica_versions.agg(
        F.max(F.struct(*COMPARED_COLUMNS)).alias("held"), F.count("*").alias("copies")
    )
    action = (
        F.when(F.isnull("held"), "insert")
        .when(F.isnull("sk"), "delete")
        .when(
            (F.col("held") != F.struct(*COMPARED_COLUMNS)) | (F.col("copies") > 1),
            "update",
        )
    )
    joined = conform_to_schema(dimension, PRODUCT_VERSION).join(
        replica_versions, VERSION_KEY, "full"
    )
    changes, metrics = materialize_with_metrics(
        joined.withColumn("action", action).dropna(subset="action"), count=F.count("*")
    )
    if metrics["count"]:
        stale_rows = changes.filter(F.col("action") != "insert").select(
            *VERSION_KEY, "held.*"
        )
        replica.change(stale_rows, changes.filter(F.col("action") != "delete"))
    log.info("dds.products published: %d versions sent", metrics["count"])
    return changes.select("action", *PRODUCT_VERSION.names)
