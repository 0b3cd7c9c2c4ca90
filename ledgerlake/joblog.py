"""A log of job runs: one JSON record per run, queryable as a table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.fs import HadoopFs

SCHEMA = ("run_id string, job string, source string, target string, rows bigint, status string, error string, "
          "started_at timestamp, finished_at timestamp")


class JobLog:
    """Records of the jobs of one run, in ``folder``. With ``table``, a catalog name shows them too.

    A name that exists keeps its folder, so that the records of all runs stay together.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str | None = None):
        self.spark, self.table, self.run_id = spark, table, uuid.uuid4().hex
        self.folder = folder.rstrip("/")
        self._fs = HadoopFs(spark)
        if table:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMA}) USING json LOCATION '{self.folder}'")
            self.folder = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]

    @contextmanager
    def job(self, name: str, source: str | None = None, target: str | None = None) -> Iterator[dict]:
        """Log the enclosed steps, failed ones too. Set ``rows`` in the record where the count is known."""
        record = {"run_id": self.run_id, "job": name, "source": source, "target": target, "rows": None, "error": None}
        now = lambda: datetime.now(timezone.utc).isoformat(timespec="milliseconds")
        started = now()
        try:
            yield record
            record["status"] = "succeeded"
        except Exception as error:
            record |= {"status": "failed", "error": f"{type(error).__name__}: {error}"[:1000]}
            raise
        finally:
            self._fs.write_text(f"{self.folder}/{uuid.uuid4().hex}.json",
                                json.dumps(record | {"started_at": started, "finished_at": now()}) + "\n")
            if self.table:
                self.spark.catalog.refreshTable(self.table)

    def records(self) -> DataFrame:
        """All records in the log's folder."""
        return self.spark.read.schema(SCHEMA).json(self.folder)
