"""Notices of offence bursts, kept right while reports stream in.

Each micro-batch finds the bursts of the sites that its reports change anew and
compares them with those in force.  The differences are its notices: +1 reports
a burst, -1 withdraws one.  A burst that grows, shrinks, splits or joins another
is withdrawn and reported in its new form; one that stays as it was is not
mentioned again.  Notices count once their micro-batch is committed, so a
restart neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.operators.bursts import find_bursts
from roadsight.operators.common import spread
from roadsight.operators.ingest import flag_reports
from roadsight.sources.tables import OFFENCE_REPORTS
from roadsight.streaming.ingest import FIELDS, ReportStream

MOMENTS = T.StructType([OFFENCE_REPORTS["location_id"], T.StructField("occurred_at", T.TimestampNTZType()),
                        T.StructField("n", T.LongType()), T.StructField("run", T.StringType())])
BURST = ["location_id", "started_at", "ended_at", "incident_count"]
NOTICES = T.StructType([
    OFFENCE_REPORTS["location_id"], T.StructField("started_at", T.TimestampNTZType()), T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("incident_count", T.LongType()), T.StructField("change", T.LongType()), T.StructField("run", T.StringType())])


def moment_changes(logged: DataFrame) -> DataFrame:
    """Changes in the number of clean incidents per site and moment that logged revisions make."""
    added = logged.select(*FIELDS, F.lit(1).alias("sign"))
    removed = logged.where("replaced IS NOT NULL").select("replaced.*", F.lit(-1).alias("sign"))
    return flag_reports(added.unionByName(removed)).where("accepted AND location_id IS NOT NULL").groupBy(
        "location_id", "occurred_at").agg(F.sum("sign").alias("n")).where("n != 0")


def bursts_in_force(notices: DataFrame) -> DataFrame:
    """The bursts that were reported and not withdrawn."""
    return notices.groupBy(*BURST).agg(F.sum("change").alias("change")).where("change > 0").select(*BURST)


class BurstStream(ReportStream):
    """The burst notices stored in ``folder``; ``run`` takes the report files that it has not taken yet."""

    count = staticmethod(moment_changes)

    def conclude(self, spark: SparkSession, run: str) -> None:
        """Write the notices of one micro-batch."""
        new = spark.read.parquet(f"{self.folder}/changes/run={run}")
        # A short list goes to every task, so that incidents of a busy site stay spread over many.
        sites = F.broadcast(new.select("location_id").distinct())
        stored = self.committed_rows("changes", MOMENTS, spark).select(*new.columns).unionByName(new)
        changes = stored.join(sites, "location_id", "left_semi")
        counted = changes.groupBy("location_id", "occurred_at").agg(F.sum("n").alias("n")).where("n > 0")
        moments = spread(counted, stored.count(), "location_id", F.to_date("occurred_at"))
        before = bursts_in_force(self.notices(spark)).join(sites, "location_id", "left_semi")
        both = find_bursts(moments).withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
        both.groupBy(*BURST).agg(F.sum("change").alias("change")).where("change != 0").write.parquet(f"{self.folder}/notices/run={run}")

    def notices(self, spark: SparkSession | None = None) -> DataFrame:
        """All committed notices: a burst, its ``change`` (+1 reported, -1 withdrawn) and the ``run`` that gave it."""
        return self.committed_rows("notices", NOTICES, spark)

    def bursts(self) -> DataFrame:
        """The bursts in force after all reports taken so far."""
        return bursts_in_force(self.notices())
