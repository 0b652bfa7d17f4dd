"""A stored cube of incidents that is refreshed from new reports and corrections.

The cube holds its finest cells: incidents by site, vehicle type, offence and
date.  A refresh adds the changes that new reports make, -1 for what a
correction replaces and +1 for what it says now, and never reads old incidents
again.  Any coarser level is a sum over the cells.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.operators.common import cut_lineage
from roadsight.operators.ingest import flag_reports
from roadsight.streaming.ingest import FIELDS, ReportStream

CODES = ["location_id", "vehicle_type", "offence_code"]
CALENDAR = [[], ["year"], ["year", "month"]]
#: The codes of each level; each comes without calendar, by year, and by month.
GROUPS = [list(g) for g in chain.from_iterable(combinations(CODES, n) for n in range(len(CODES) + 1))]


def cell_changes(logged: DataFrame) -> DataFrame:
    """Changes in the number of clean incidents per cell that logged revisions make."""
    added = logged.select(*FIELDS, F.lit(1).alias("sign"))
    removed = logged.where("replaced IS NOT NULL").select("replaced.*", F.lit(-1).alias("sign"))
    return flag_reports(added.unionByName(removed)).where("accepted").groupBy(*CODES, F.to_date("occurred_at").alias("date")).agg(
        F.sum("sign").alias("n")).where("n != 0")


class IncidentCube(ReportStream):
    """The cube stored in ``folder``; ``run`` refreshes it with the report files that it has not taken yet."""

    count = staticmethod(cell_changes)

    def cells(self) -> DataFrame:
        """``location_id, vehicle_type, offence_code, date, n`` for every cell with incidents."""
        return self.changes().groupBy(*CODES, "date").agg(F.sum("n").alias("n")).where("n > 0")

    def levels(self) -> DataFrame:
        """All levels of the cube, one row per level and group with incidents.

        ``level`` names its columns; the others are null. A null in one of its
        own columns is the group of incidents without that value.
        """
        def level(columns: list[str], calendar: list[str]) -> str:
            return ",".join([*columns, *calendar]) or "total"

        groups = F.array(*(F.struct(F.lit(i).alias("group"), *((F.col(c) if c in g else F.lit(None).cast(kind)).alias(c) for c, kind in zip(
            CODES, ("int", "int", "string"), strict=True))) for i, g in enumerate(GROUPS)))
        days = cut_lineage(self.cells().select("date", "n", F.inline(groups)).groupBy("group", *CODES, "date").agg(F.sum("n").alias("n")))
        names = F.array(*(F.array(*(F.lit(level(g, c)) for c in CALENDAR)) for g in GROUPS))
        calendar = F.array(*(F.struct(
            F.lit(i).alias("parts"), *((f("date") if name in c else F.lit(None).cast("int")).alias(name) for name, f in (("year", F.year), ("month", F.month))))
            for i, c in enumerate(CALENDAR)))
        return days.select("*", F.inline(calendar)).groupBy(names[F.col("group")][F.col("parts")].alias("level"), *CODES, "year", "month").agg(
            F.sum("n").alias("n"), F.count("*").alias("active_days"))
