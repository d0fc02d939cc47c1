"""Expected calls per team and day, for planning shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.plans.warehouse import with_agent

# How much the calls of one, two and three weeks earlier count.
WEEK_WEIGHTS = (3, 2, 2)


def volume_forecast(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Each team's expected calls in the week after the fact's last date, and in
    the week up to it beside the actual ones, to judge the forecast by.

    A day's forecast is the weighted mean of the same weekday in up to three
    weeks before, as far back as the fact reaches; without an earlier week it
    is 0. So no day of the past week is forecast from that week. Agents without
    a manager are one team.

    Calls are added up by team and day before they are carried forward to the
    days that they count for.
    """
    agents = fact.groupBy("call_date", "agent_num").agg(F.count("*").alias("calls"))
    days = with_agent(agents, org_lines).groupBy("manager_id", "call_date").agg(F.sum("calls").alias("calls"))
    span = fact.agg(F.struct(F.min("call_date").alias("first"), F.max("call_date").alias("last"))).scalar()
    first, last = span["first"], span["last"]

    nothing = F.lit(0).cast("long")
    rows = lambda day, actual, weighted: F.struct(day.alias("call_date"), actual.alias("actual"), weighted.alias("weighted"))
    past = [rows(F.date_add("call_date", 7 * k), nothing, F.col("calls") * w) for k, w in enumerate(WEEK_WEIGHTS, 1)]
    carried = days.select("manager_id", F.inline(F.array(rows(F.col("call_date"), F.col("calls"), nothing), *past)))
    shown = F.sequence(F.date_sub(last, 6), F.date_add(last, 7))
    frame = days.select("manager_id").distinct().select("manager_id", F.explode(shown).alias("call_date"), nothing.alias("actual"), nothing.alias("weighted"))
    known = [F.when(F.date_sub("call_date", 7 * k) >= first, w).otherwise(0) for k, w in enumerate(WEEK_WEIGHTS, 1)]
    return (
        carried.where(F.col("call_date").between(F.date_sub(last, 6), F.date_add(last, 7)))
        .unionByName(frame)
        .groupBy("manager_id", "call_date")
        .agg(F.sum("actual").alias("actual"), F.sum("weighted").alias("weighted"))
        .select(
            "manager_id",
            "call_date",
            F.when(F.col("call_date") <= last, F.col("actual")).alias("actual_calls"),
            F.coalesce(F.try_divide("weighted", sum(known, F.lit(0))), F.lit(0.0)).alias("forecast_calls"),
        )
    )
