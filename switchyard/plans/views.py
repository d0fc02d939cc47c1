"""Replaceable reporting views for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.plans import reports

DAILY_AGENT_VIEW = "vw_daily_agent_scorecard"
MANAGER_DAILY_VIEW = "vw_manager_daily_rollup"
UNMAPPED_VIEW = "vw_data_quality_unmapped"


def register_views(spark: SparkSession, fact: DataFrame, org_lines: DataFrame, managers: DataFrame) -> dict[str, str]:
    """Create or replace the three session views over ``fact``.

    The views are stored plans, expanded on every read; a dashboard query on
    them is optimized together with its own filters. Returns view names.
    """
    card = reports.agent_scorecard(fact, org_lines, managers).drop("rank_within_team_by_speed")
    rollup = reports.manager_rollup(fact, org_lines, managers).drop("team_rank_by_volume")
    unmapped = reports.unmapped_daily(fact, org_lines)
    card.createOrReplaceTempView(DAILY_AGENT_VIEW)
    rollup.createOrReplaceTempView(MANAGER_DAILY_VIEW)
    unmapped.createOrReplaceTempView(UNMAPPED_VIEW)
    return {"agent": DAILY_AGENT_VIEW, "manager": MANAGER_DAILY_VIEW, "unmapped": UNMAPPED_VIEW}
