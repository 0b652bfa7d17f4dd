"""Merging upload batches into a lasting report log, restartably.

The log is an appended Parquet table of report rows and a list of committed
batches.  A run appends the rows of all batches that are not listed yet, and
then lists them; rows of a run that stopped in between are never read, and
their batches are merged by the next run.  A late batch is just a new name, so
the order of batches does not matter.  The stored table is the highest revision
per report over the committed rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.operators.ingest import REPORT_FIELDS, latest_revisions
from roadsight.sources.registry import read_json_log
from roadsight.sources.tables import OFFENCE_REPORTS

COMMIT_SCHEMA = T.StructType([T.StructField("batch_name", T.StringType()), T.StructField("run", T.StringType())])
LOGGED_COLUMNS = ["report_id", "revision", *REPORT_FIELDS]
LOGGED_SCHEMA = T.StructType([*(OFFENCE_REPORTS[c] for c in LOGGED_COLUMNS), T.StructField("run", T.StringType())])


class ReportLog:
    """The report log in ``folder``, which may lie on any file system that Spark reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def committed(self) -> DataFrame:
        """``batch_name, run`` of all committed batches; a batch without a name has a null one."""
        return read_json_log(self.spark, f"{self.folder}/commits", COMMIT_SCHEMA)

    def append(self, reports: DataFrame) -> str:
        """Write the rows of all batches not committed yet; returns the run to commit."""
        # Broadcast, as a shuffle by batch would bring a large batch to one task.
        done = F.broadcast(self.committed())
        pending = reports.join(done, reports["batch_name"].eqNullSafe(done["batch_name"]), "left_anti")
        run = uuid.uuid4().hex
        pending.select(*LOGGED_COLUMNS).write.parquet(f"{self.folder}/reports/run={run}")
        return run

    def commit(self, run: str) -> int:
        """List the run's batches as committed; returns their number."""
        batches = self.spark.read.schema(LOGGED_SCHEMA).parquet(f"{self.folder}/reports/run={run}").select(
            "batch_name", F.lit(run).alias("run")).distinct()
        before = self.committed().count()
        batches.write.mode("append").option("ignoreNullFields", "false").json(f"{self.folder}/commits")
        return self.committed().count() - before

    def merge(self, reports: DataFrame) -> int:
        """Merge every batch that is not committed yet; returns their number."""
        return self.commit(self.append(reports))

    def current(self) -> DataFrame:
        """The latest revision of every report over the committed batches."""
        rows = self.spark.read.schema(LOGGED_SCHEMA).parquet(f"{self.folder}/reports")
        runs = self.committed().select("run").distinct()
        return latest_revisions(rows.join(runs, "run", "left_semi"), REPORT_FIELDS)
