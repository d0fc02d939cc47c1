"""Teams over time: who belonged to which manager when, and whose calls those were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.parsing import strict_date
from switchyard.plans.warehouse import dim_manager, with_agent

HISTORY_TABLE = "org_chart_history_export"


def undated_lines(history: DataFrame) -> DataFrame:
    """Org chart lines without a real ``yyyy-MM-dd`` date, values unchanged."""
    return history.where(strict_date("EffectiveFrom").isNull())


def agent_team_history(history: DataFrame) -> DataFrame:
    """The periods in which each agent belonged to each manager.

    ``history`` holds org chart lines with the date from which they count. Of
    an agent's lines for one date the last one counts. One row for each agent
    and period: ``agent_num``, ``manager_id`` (NULL: none), ``valid_from`` and
    ``valid_to``, its last day, NULL for the latest period. Lines that change
    nothing make no period of their own.
    """
    dated = history.select(
        F.col("AgentNum").cast("int").alias("agent_num"),
        F.col("ManagerID").alias("manager_id"),
        strict_date("EffectiveFrom").alias("valid_from"),
        "ExportRow",
    ).where(F.col("valid_from").isNotNull())
    agent = Window.partitionBy("agent_num").orderBy("valid_from")
    last = F.row_number().over(Window.partitionBy("agent_num", "valid_from").orderBy(F.col("ExportRow").desc()))
    before = F.lag(F.struct("manager_id")).over(agent)
    return (
        dated.withColumn("line", last)
        .where("line = 1")
        .withColumn("same", before.isNotNull() & F.col("manager_id").eqNullSafe(before["manager_id"]))
        .where(~F.col("same"))
        .select("agent_num", "manager_id", "valid_from", F.date_sub(F.lead("valid_from").over(agent), 1).alias("valid_to"))
    )


def team_rollup_as_assigned(fact: DataFrame, periods: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Daily team rollup with each call under the team of its agent on that day.

    ``periods`` is :func:`agent_team_history`. Calls of agents without a period
    or manager on the day stay under a NULL ``manager_id``.
    ``calls_now_elsewhere`` counts calls that the current org chart credits to
    another team.

    Calls are added up by agent and day first. Agent-days and period starts
    then lie in one sequence for each agent, where the last start before a day
    is the period that holds it: no range join.
    """
    days = fact.groupBy("agent_num", "call_date").agg(
        F.count("*").alias("calls"), F.sum("duration_sec").alias("seconds"), F.sum(F.col("resolved_flag").cast("long")).alias("resolved")
    )
    none = F.lit(None).cast("long")
    starts = periods.select(
        "agent_num", F.col("valid_from").alias("call_date"), none.alias("calls"), none.alias("seconds"), none.alias("resolved"), F.struct("manager_id").alias("team")
    )
    sequence = days.withColumn("team", F.lit(None).cast(starts.schema["team"].dataType)).unionByName(starts)
    upto = Window.partitionBy("agent_num").orderBy("call_date", F.col("calls").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = sequence.withColumn("team", F.last("team", ignorenulls=True).over(upto)["manager_id"]).where("calls IS NOT NULL")
    elsewhere = F.when(~F.col("manager_id").eqNullSafe(F.col("team")), F.col("calls")).otherwise(0)
    teams = (
        with_agent(placed, org_lines)
        .withColumn("elsewhere", elsewhere)
        .groupBy("call_date", F.col("team").alias("manager_id"))
        .agg(
            F.sum("calls").alias("team_calls_handled"),
            F.count("*").alias("active_agents"),
            (F.sum("seconds") / F.sum("calls")).alias("team_avg_handle_time_sec"),
            (F.sum("resolved") / F.sum("calls")).alias("team_resolution_rate"),
            F.sum("elsewhere").alias("calls_now_elsewhere"),
        )
    )
    names = dim_manager(managers).select("manager_id", "manager_name")
    figures = [c for c in teams.columns if c not in ("call_date", "manager_id")]
    return teams.join(names, "manager_id", "left").select("call_date", "manager_id", "manager_name", *figures)
