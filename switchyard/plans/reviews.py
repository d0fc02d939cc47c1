"""Reports that put figures into perspective: shifts, feeds, norms and restatements."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.operators.versions import latest_version, version_order
from switchyard.plans.warehouse import VERSION_ARRIVAL, winners, with_agent
from switchyard.sources.feeds import FEEDS


def peak_concurrent_calls(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Per team and day, the most calls in progress at once and when first.

    A call lasts from its start up to, not including, its end. Days without a
    call in progress have 0 and NULL. Agents without a manager are one team.

    Starts and ends are added up by second before they are put in order, so a
    team's day never has more rows than seconds, however many calls it takes.
    """
    moments = F.when(
        F.col("duration_sec") > 0,
        F.array(
            F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")),
            F.struct(F.expr("start_ts + make_dt_interval(0, 0, 0, duration_sec)").alias("at"), F.lit(-1).alias("change")),
        ),
    ).otherwise(F.array(F.struct(F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))))
    team = ["call_date", "manager_id"]
    seconds = (
        with_agent(fact, org_lines)
        .select(*team, F.inline(moments))
        .groupBy(*team, "at")
        .agg(F.sum("change").alias("change"))
    )
    running = F.sum("change").over(Window.partitionBy(*team).orderBy("at"))
    return (
        seconds.withColumn("calls", running)
        .groupBy(*team)
        .agg(F.max("calls").alias("peak_calls"), F.min_by("at", F.struct(-F.col("calls"), "at")).alias("first_at"))
        .select(*team, "peak_calls", F.when(F.col("peak_calls") > 0, F.col("first_at")).alias("peak_at"))
    )


def report_restatement(competing: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Each team's daily figures as first published and as they are now.

    ``competing`` are valid versions. A day's first report knows the lines
    loaded by its midnight. In the order of versions, one is published if the
    next comes after the midnight of its own call date, and final if none
    follows: both are found in one pass.
    """
    best = latest_version(competing, ["call_ref", "load_ts"], "load_ts", VERSION_ARRIVAL, tie="last")
    following = F.lead("load_ts").over(Window.partitionBy("call_ref").orderBy("load_ts"))
    midnight = F.date_add("call_date", 1).cast("timestamp_ntz")
    versions = (
        best.withColumn("following", following)
        .withColumn("published", (F.col("load_ts") < midnight) & (F.col("following").isNull() | (F.col("following") >= midnight)))
        .withColumn("final", F.col("following").isNull())
        .where("published OR final")
    )
    sides = ("published", "final")
    sums = {"calls": F.lit(1), "seconds": F.col("duration_sec"), "resolved": F.col("resolved_flag").cast("long")}
    totals = [F.sum(F.when(F.col(side), value).otherwise(0)).alias(f"{side}_{name}") for side in sides for name, value in sums.items()]
    agents = with_agent(versions.groupBy("call_date", "agent_num").agg(*totals), org_lines)
    teams = agents.groupBy("call_date", "manager_id").agg(*[F.sum(f"{s}_{n}").alias(f"{s}_{n}") for s in sides for n in sums])
    share = lambda side, name: F.try_divide(F.col(f"{side}_{name}"), F.col(f"{side}_calls"))
    return teams.select(
        "call_date",
        "manager_id",
        *[f"{side}_calls" for side in sides],
        *[share(side, "seconds").alias(f"{side}_avg_handle_time_sec") for side in sides],
        *[share(side, "resolved").alias(f"{side}_resolution_rate") for side in sides],
    )


def feed_overlap(competing: DataFrame) -> DataFrame:
    """Per pair of feeds, the calls in both and how often their latest versions differ.

    A call has at most one latest version per feed, so all pairs are compared
    inside one small group. There is a row for every pair, shared calls or not.
    """
    latest = latest_version(competing, ["call_ref", "source_system"], "load_ts", ["export_row"], tie="last")
    values = F.struct("duration_sec", "reason", "resolved_flag")
    names = [name for name, _, _ in FEEDS]
    calls = latest.groupBy("call_ref").agg(*[F.max(F.when(F.col("source_system") == name, values)).alias(name) for name in names])
    compared = {"duration_differs": "duration_sec", "reason_differs": "reason", "resolution_differs": "resolved_flag"}

    def pair(a: str, b: str):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        differs = {name: ~F.col(a)[field].eqNullSafe(F.col(b)[field]) for name, field in compared.items()}
        differs["any_differs"] = ~F.col(a).eqNullSafe(F.col(b))
        counts = [F.count_if(both).alias("shared_calls"), *[F.count_if(both & d).alias(name) for name, d in differs.items()]]
        return F.struct(F.lit(a).alias("feed_a"), F.lit(b).alias("feed_b"), *counts)

    return calls.agg(F.array(*[pair(a, b) for a, b in combinations(names, 2)]).alias("pairs")).select(F.inline("pairs"))


def reason_adjusted_scorecard(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Each agent's figures beside what the reasons of their calls lead one to expect.

    The norm of a reason is its mean over all agents; an agent's expected value
    is the mean norm of their calls. Calls are added up by agent and reason
    first, and norms are taken from those sums. A missing reason is one reason.
    """
    sums = fact.groupBy("agent_num", "reason").agg(
        F.count("*").alias("calls"), F.sum("duration_sec").alias("seconds"), F.sum(F.col("resolved_flag").cast("long")).alias("resolved")
    )
    norms = sums.groupBy(F.col("reason").alias("of")).agg(
        (F.sum("seconds") / F.sum("calls")).alias("norm_seconds"), (F.sum("resolved") / F.sum("calls")).alias("norm_resolved")
    )
    mean = lambda value: F.sum(value) / F.sum("calls")
    agents = (
        sums.join(norms, F.col("reason").eqNullSafe(F.col("of")))
        .groupBy("agent_num")
        .agg(
            F.sum("calls").alias("calls_handled"),
            mean("seconds").alias("avg_handle_time_sec"),
            mean(F.col("calls") * F.col("norm_seconds")).alias("expected_handle_time_sec"),
            mean("resolved").alias("resolution_rate"),
            mean(F.col("calls") * F.col("norm_resolved")).alias("expected_resolution_rate"),
        )
    )
    return with_agent(agents, org_lines).select("agent_num", "agent_name", "manager_id", *[c for c in agents.columns if c != "agent_num"])


def agent_occupancy(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """How much of an agent's day, from first start to last end, went into calls.

    Seconds with several calls in progress, as under a shared login, count once
    in ``busy_sec``; the rest of them is ``parallel_sec``. Calls without a
    positive duration are left out.

    Calls are added up by start first, so an agent's day has at most as many
    rows as seconds. In order of starts, each row adds what reaches beyond the
    latest end so far, or leaves an idle stretch before it.
    """
    day = ["call_date", "agent_num"]
    time = F.hour("start_ts") * 3600 + F.minute("start_ts") * 60 + F.second("start_ts")
    starts = (
        fact.where("duration_sec > 0")
        .groupBy(*day, "start_ts")
        .agg(F.max("duration_sec").alias("longest"), F.sum("duration_sec").alias("seconds"))
        .withColumn("start", F.datediff("start_ts", "call_date").cast("long") * 86400 + time)
        .withColumn("end", F.col("start") + F.col("longest"))
    )
    earlier = Window.partitionBy(*day).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    agents = (
        starts.withColumn("reached", F.coalesce(F.max("end").over(earlier), "start"))
        .groupBy(*day)
        .agg(
            F.min("start_ts").alias("first_start"),
            (F.max("end") - F.min("start")).alias("span"),
            F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("busy_sec"),
            F.sum("seconds").alias("seconds"),
            F.max(F.greatest(F.col("start") - F.col("reached"), F.lit(0))).alias("longest_idle_sec"),
        )
    )
    return with_agent(agents, org_lines).select(
        *day,
        "agent_name",
        "manager_id",
        "first_start",
        F.expr("first_start + make_dt_interval(0, 0, 0, CAST(span AS DECIMAL(18, 6)))").alias("last_end"),
        "busy_sec",
        (F.col("seconds") - F.col("busy_sec")).alias("parallel_sec"),
        (F.col("busy_sec") / F.col("span")).alias("occupancy"),
        "longest_idle_sec",
    )


def feed_dropout_impact(competing: DataFrame) -> DataFrame:
    """What the fact would lose or change without each of the feeds.

    A call's best version per feed is all that the fact with or without a feed
    can choose from, so every feed is judged in one pass over the lines. There
    is a row for each feed, also for one without lines.
    """
    values = F.struct("agent_num", "call_date", "start_ts", "duration_sec", "reason", "resolved_flag")
    version = F.struct("load_ts", *VERSION_ARRIVAL, values.alias("call"))
    names = [name for name, _, _ in FEEDS]
    best = competing.groupBy("call_ref").agg(*[F.max(F.when(F.col("source_system") == name, version)).alias(name) for name in names])
    chosen = F.greatest(*names)["call"]

    def impact(feed: str):
        rest = F.greatest(*[name for name in names if name != feed])["call"]
        lost, same = rest.isNull(), rest.eqNullSafe(chosen)
        seconds = [F.coalesce(F.sum(call["duration_sec"]), F.lit(0)) for call in (rest, chosen)]
        return F.struct(
            F.lit(feed).alias("feed"),
            F.count_if(lost).alias("calls_lost"),
            F.count_if(~lost & ~same).alias("calls_changed"),
            F.count_if(same).alias("calls_unchanged"),
            (seconds[0] - seconds[1]).alias("handle_time_change_sec"),
        )

    return best.agg(F.array(*[impact(name) for name in names]).alias("feeds")).select(F.inline("feeds"))


def hidden_duplicate_calls(competing: DataFrame) -> DataFrame:
    """Calls that the fact counts again under another spelling of their reference.

    References are the same call if they differ only in spaces, tabs and line
    breaks around them and in the case of ASCII letters. The best version of
    all spellings is the call to keep; every other one gives a row.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.btrim("call_ref", F.lit(" \t\r\n")), letters.upper(), letters)
    best_first = Window.partitionBy("plain").orderBy(*version_order("load_ts", VERSION_ARRIVAL, "last"), "call_ref")
    compared = ["agent_num", "call_date", "start_ts", "duration_sec"]
    return (
        winners(competing)
        .withColumn("plain", plain)
        .withColumn("kept", F.first(F.struct("call_ref", F.struct(*compared).alias("call"))).over(best_first))
        .withColumn("place", F.row_number().over(best_first))
        .where("place > 1")
        .select(
            "call_ref",
            F.col("kept.call_ref").alias("kept_call_ref"),
            "call_date",
            "agent_num",
            "duration_sec",
            F.col("source_system").alias("winning_source"),
            (F.struct(*compared) == F.col("kept.call")).alias("values_agree"),
        )
    )
