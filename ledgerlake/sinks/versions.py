"""Tables published as complete versions behind one catalog name.

Every publication is written to a folder of its own. Only once it is complete does the name
point to it, by one change of the table's location in the catalog. No file is moved or
overwritten, so this is as safe on object stores as on disks: readers get the old version or
the new one, a failed load changes nothing, queries that run finish on the version they opened,
and earlier versions can be shown again. Removing old versions is left to a retention policy.

One job publishes a name at a time. A session that has read the name before sees the new
version after ``REFRESH TABLE``; the publishing session and new ones see it at once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.fs import HadoopFs
from ledgerlake.sinks.lake import quote, quote_table
from ledgerlake.sinks.warehouse import check_drift

_MANAGED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


@dataclass(frozen=True)
class Version:
    """One complete copy of a table's rows."""

    number: int
    location: str
    rows: int
    label: str | None = None


class VersionedTable:
    """A catalog table ``name`` whose versions lie below the folder ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self._fs = HadoopFs(spark)

    def versions(self) -> list[Version]:
        """All complete versions, oldest first."""
        records = f"{self.root}/_versions"
        return [Version(**json.loads(self._fs.read_text(f"{records}/{name}"))) for name in self._fs.list_names(records)]

    def shown(self) -> Version | None:
        """The version that the name returns now; None if there is none, or one of another folder."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(self.name)}").where("col_name = 'Location'").first()
        location = self._fs.qualified(details["data_type"])
        return next((version for version in self.versions() if self._fs.qualified(version.location) == location), None)

    def publish(self, rows: DataFrame, label: str | None = None, partition_by: tuple[str, ...] = ()) -> Version:
        """Write ``rows`` as the next version and show it.

        Columns or types that differ from the table's stop the job before anything is written.
        """
        if self.spark.catalog.tableExists(self.name):
            check_drift(self.spark.table(self.name).schema, rows.schema, self.name)
        number = len(self.versions()) + 1
        location = f"{self.root}/version-{number:06d}-{uuid.uuid4().hex[:12]}"
        written = rows.hint("rebalance", *partition_by) if partition_by else rows
        try:
            written.write.partitionBy(*partition_by).parquet(location)
        except Exception:
            self._fs.delete_own(location)
            raise
        version = Version(number, location, self.spark.read.schema(rows.schema).parquet(location).count(), label)
        self._fs.write_text(f"{self.root}/_versions/{number:06d}.json", json.dumps(asdict(version)))
        self._show(version, rows.schema, partition_by)
        return version

    def restore(self, version: Version) -> None:
        """Show an earlier version again."""
        self._show(version)

    def _show(self, version: Version, schema: T.StructType | None = None, partition_by: tuple[str, ...] = ()) -> None:
        table = quote_table(self.name)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version.location}'")
        else:
            columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            partitions = f" PARTITIONED BY ({', '.join(map(quote, partition_by))})" if partition_by else ""
            # Partitions are found in the version's folder, not listed in the catalog, where they would outlive it.
            before = self.spark.conf.get(_MANAGED_PARTITIONS)
            self.spark.conf.set(_MANAGED_PARTITIONS, "false")
            try:
                self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{partitions} LOCATION '{version.location}'")
            finally:
                self.spark.conf.set(_MANAGED_PARTITIONS, before)
        self.spark.catalog.refreshTable(self.name)
