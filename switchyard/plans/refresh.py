"""Published daily reports, brought up to date by the days that a merge touched.

Every refresh writes new rows for its days only. What counts for a day are the
rows of its last refresh, so a day left without calls has none, the reports of
other days stay as they are, and a refresh that stops halfway shows nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans import reports
from switchyard.plans.incremental import FactStore
from switchyard.sources.sinks import stash

# Days whose rolling handle time a day's calls are part of: itself and six more.
ROLLING_DAYS = 7
_DAYS = "report string, call_date date, refresh int, refreshed_at timestamp_ntz, delivery string"


class ReportStore:
    """Agent scorecard, team rollup, rolling handle time and unmapped volume.

    Layout under ``root``: a folder for each report with one sub-folder for
    each refresh, ``days``: which refresh holds a report's day, and ``calls``:
    what the reports of a refresh count.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def days(self) -> DataFrame:
        """Every day that a refresh has written, by report."""
        try:
            return self.spark.read.schema(_DAYS).parquet(f"{self.root}/days")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _DAYS)

    def read(self, report: str) -> DataFrame:
        """The stored report, with ``refreshed_at``: the load timestamp of the
        last merged export that touched the row's day."""
        last = self.days().where(F.col("report") == report).groupBy("call_date").agg(F.max_by(F.struct("refresh", "refreshed_at"), "refresh").alias("last"))
        days = last.select("call_date", "last.refresh", "last.refreshed_at")
        rows = self.spark.read.parquet(f"{self.root}/{report}")
        columns = [c for c in rows.columns if c != "refresh"]
        # One row for each day, so the planner sends it to every task.
        return rows.join(days, ["call_date", "refresh"]).select(*columns, "refreshed_at")

    def refresh(self, store: FactStore, delivery: str, org_lines: DataFrame, managers: DataFrame) -> int:
        """Compute the reports of the days that a merge touched; returns how many.

        Only calls of those days are read, and for the rolling handle time
        those of the six days before and after. A delivery is refreshed once.
        """
        known = self.days()
        number, done = known.agg(F.coalesce(F.max("refresh"), F.lit(0)) + 1, F.coalesce(F.bool_or(F.col("delivery") == delivery), F.lit(False))).first()
        touched = {} if done else {r.call_date: r.touched_at for r in store.touched_days(delivery).collect()}
        if not touched:
            return 0
        rolled: dict = {}
        for day, at in touched.items():
            for later in (day + timedelta(i) for i in range(ROLLING_DAYS)):
                rolled[later] = max(at, rolled.get(later, at))
        needed = {day - timedelta(i) for day in rolled for i in range(ROLLING_DAYS)}
        # The versions of a call are ranked once for all reports.
        counted = store.fact(sorted(needed)).select("call_date", "agent_num", "duration_sec", "resolved_flag")
        calls = stash(counted, f"{self.root}/calls/refresh={number}")
        fact = calls.where(F.col("call_date").isin(list(touched)))
        fresh = {
            "agent_scorecard": (reports.agent_scorecard(fact, org_lines, managers), touched),
            "manager_rollup": (reports.manager_rollup(fact, org_lines, managers), touched),
            "unmapped_daily": (reports.unmapped_daily(fact, org_lines), touched),
            "rolling_7day": (reports.rolling_7day(calls), rolled),
        }
        written = []
        for report, (rows, days) in fresh.items():
            rows.where(F.col("call_date").isin(list(days))).write.mode("overwrite").parquet(f"{self.root}/{report}/refresh={number}")
            written += [(report, day, number, at, delivery) for day, at in days.items()]
        self.spark.createDataFrame(written, _DAYS).coalesce(1).write.mode("append").parquet(f"{self.root}/days")
        return len(touched)
