"""Streaming ingest of offence reports, with counts that stay current.

A lasting folder holds the state: the log of revisions, the changes in counts
and the stream's checkpoint.  Each micro-batch looks up which stored revisions
its reports replace, logs the new ones beside what they replace, and writes the
change in counts this makes: +1 for the new revision, -1 for the replaced one.
Live views sum these changes, so a correction moves a report's count, a
rejected correction removes it, and late reports simply add to it.

Nothing is kept in memory between micro-batches, and nothing is dropped for
lateness.  A micro-batch counts once it is listed as committed; what a stopped
run left behind is never read, and its reports are taken again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.operators.common import cut_lineage
from roadsight.operators.ingest import CLEAN_FIELDS, REASONS, flag_reports, latest_revisions
from roadsight.operators.risk import risk_from_days
from roadsight.sources.registry import read_json_log
from roadsight.sources.tables import OFFENCE_REPORTS

FIELDS = ["received_at", *CLEAN_FIELDS]
REPORT = T.StructType([OFFENCE_REPORTS[f] for f in ["report_id", "revision", *FIELDS]])
LOG = T.StructType([*REPORT.fields, T.StructField("replaced", T.StructType([OFFENCE_REPORTS[f] for f in FIELDS])),
                    T.StructField("run", T.StringType())])
COMMITS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("run", T.StringType())])
CHANGE_KEYS = ["accepted", "location_id", "date", "hour", "received_date", *REASONS]


def count_changes(logged: DataFrame) -> DataFrame:
    """``rows, coded`` per site, day and hour (accepted) or arrival day and reasons (rejected)."""
    added = logged.select(*FIELDS, F.lit(1).alias("sign"))
    removed = logged.where("replaced IS NOT NULL").select("replaced.*", F.lit(-1).alias("sign"))
    flagged = flag_reports(added.unionByName(removed))
    ok, sign = F.col("accepted"), F.col("sign")
    return flagged.select(
        ok, F.when(ok, F.col("location_id")).alias("location_id"), F.when(ok, F.to_date("occurred_at")).alias("date"),
        F.when(ok, F.hour("occurred_at")).alias("hour"), F.when(~ok, F.to_date("received_at")).alias("received_date"),
        *REASONS, sign, F.when(F.col("offence_code").isNotNull(), sign).otherwise(0).alias("coded_sign"),
    ).groupBy(*CHANGE_KEYS).agg(F.sum("sign").alias("rows"), F.sum("coded_sign").alias("coded")).where("rows != 0 OR coded != 0")


class ReportStream:
    """The stream's state in ``folder``, which may lie on any file system that Spark writes."""

    #: Which changes in counts logged revisions make.
    count = staticmethod(count_changes)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def run(self, source: str, files_per_batch: int = 1000) -> None:
        """Take all report files of ``source`` (a Parquet file or folder) not taken yet, then stop."""
        # A pattern lets the file source accept a single file as well as a folder.
        pattern = f"{source.rstrip('/')[:-1]}[{source.rstrip('/')[-1]}]"
        reports = self.spark.readStream.schema(OFFENCE_REPORTS).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
        query = (reports.select(*REPORT.fieldNames()).writeStream.foreachBatch(self.take)
                 .option("checkpointLocation", f"{self.folder}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def take(self, batch: DataFrame, number: int) -> None:
        """Log one micro-batch and its changes in counts; a batch that is committed already is left alone."""
        spark = batch.sparkSession
        if not self._commits(spark).where(F.col("batch") == number).isEmpty():
            return
        run = uuid.uuid4().hex
        new = latest_revisions(batch, FIELDS)
        again = self._logged(spark).join(batch.select("report_id").distinct(), "report_id", "left_semi")
        stored = latest_revisions(again, FIELDS).select(
            "report_id", F.col("revision").alias("stored_revision"), F.struct(*FIELDS).alias("replaced"))
        higher = new.join(stored, "report_id", "left").where("stored_revision IS NULL OR revision > stored_revision")
        higher.drop("stored_revision").write.parquet(f"{self.folder}/revisions/run={run}")
        written = spark.read.schema(LOG).parquet(f"{self.folder}/revisions/run={run}")
        self.count(written).write.parquet(f"{self.folder}/changes/run={run}")
        self.conclude(spark, run)
        spark.createDataFrame([(number, run)], COMMITS).coalesce(1).write.mode("append").json(f"{self.folder}/commits")

    def conclude(self, spark: SparkSession, run: str) -> None:
        """What else a kind of stream writes for a micro-batch before its commit."""

    def _commits(self, spark: SparkSession) -> DataFrame:
        return read_json_log(spark, f"{self.folder}/commits", COMMITS)

    def committed_rows(self, table: str, schema: T.StructType, spark: SparkSession | None = None) -> DataFrame:
        """The rows that committed micro-batches wrote to one of the stream's tables."""
        spark = spark or self.spark
        commits = self._commits(spark)
        if commits.isEmpty():
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/{table}").join(commits.select("run"), "run", "left_semi")

    def _logged(self, spark: SparkSession) -> DataFrame:
        return self.committed_rows("revisions", LOG, spark)

    def current(self) -> DataFrame:
        """The latest revision of every report, with its rejection flags."""
        return flag_reports(latest_revisions(self._logged(self.spark), FIELDS))

    def changes(self) -> DataFrame:
        """The committed changes in counts."""
        return self.spark.read.parquet(f"{self.folder}/changes").join(self._commits(self.spark).select("run"), "run", "left_semi")


def daily_location_counts(changes: DataFrame) -> DataFrame:
    """Per site and day with at least one clean incident: incidents with a code."""
    days = changes.where("accepted AND location_id IS NOT NULL").groupBy("location_id", "date").agg(
        F.sum("rows").alias("rows"), F.sum("coded").alias("incident_count"))
    return days.where("rows > 0").select("location_id", "date", "incident_count")


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Per site (and the network, null site) and hour: incidents with a code, where above 0."""
    accepted = changes.where("accepted")
    sites = accepted.where("location_id IS NOT NULL").select("location_id", "hour", "coded")
    network = accepted.select(F.lit(None).cast("int").alias("location_id"), "hour", "coded")
    return sites.union(network).groupBy("location_id", "hour").agg(F.sum("coded").alias("n")).where("n > 0")


def rejection_counts(changes: DataFrame) -> DataFrame:
    """Rejected reports per arrival day of their latest revision, and per reason."""
    per_day = changes.where("NOT accepted").groupBy("received_date").agg(
        F.sum("rows").alias("rejected"), *[F.sum(F.when(F.col(r), F.col("rows")).otherwise(0)).alias(r) for r in REASONS])
    return per_day.where("rejected > 0")


def location_risk(changes: DataFrame) -> DataFrame:
    """The site risk table of the reports taken so far."""
    days = changes.where("accepted").groupBy("location_id", "date").agg(F.sum("rows").alias("rows"), F.sum("coded").alias("coded"))
    return risk_from_days(cut_lineage(days.where("rows > 0")))
