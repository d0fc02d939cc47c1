"""Declared rules of the warehouse tables, checked as jobs before a write.

The rules are the warehouse schema's NOT NULL columns, keys, references,
CHECK rules and string widths. Each check family returns one DataFrame with
a row per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.constraints import (
    foreign_key_orphans,
    key_duplicates,
    null_counts,
    predicate_failures,
    width_overruns,
)
from switchyard.plans.tables import WarehouseTables
from switchyard.plans.warehouse import FACT_COLUMNS, MAPPED, UNMAPPED

DIM_DATE_COLUMNS = (
    "date_key",
    "day_of_week",
    "day_name",
    "is_weekday",
    "iso_week",
    "month_num",
    "month_name",
    "year_num",
    "year_month",
)

# Required (NOT NULL) columns of each warehouse table.
REQUIRED = {
    "stg_call_raw": (
        "call_ref",
        "agent_id_raw",
        "call_date",
        "start_ts",
        "duration_sec",
        "resolved_flag",
        "load_ts",
        "source_system",
        "ingested_at",
    ),
    "dim_manager": ("manager_id", "manager_name", "title"),
    "dim_agent": ("agent_num", "manager_assignment_status"),
    "fact_call_clean": tuple(c for c in FACT_COLUMNS if c != "reason"),
    "dim_date": DIM_DATE_COLUMNS,
}

# Key columns of each warehouse table.
KEYS = {
    "stg_call_raw": ("source_order", "export_row"),
    "dim_manager": ("manager_id",),
    "dim_agent": ("agent_num",),
    "fact_call_clean": ("call_ref",),
    "dim_date": ("date_key",),
}

# Declared maximum text widths, in characters.
WIDTHS = {
    "stg_call_raw": {"call_ref": 20, "agent_id_raw": 20, "reason": 100, "source_system": 30},
    "dim_manager": {"manager_id": 10, "manager_name": 100, "title": 50},
    "dim_agent": {"agent_name": 100, "manager_id": 10, "manager_assignment_status": 30},
    "fact_call_clean": {"call_ref": 20, "reason": 100, "winning_source": 30},
    "dim_date": {"day_name": 10, "month_name": 10, "year_month": 7},
}


def warehouse_frames(tables: WarehouseTables) -> dict[str, DataFrame]:
    """The five warehouse tables by name."""
    return {
        "stg_call_raw": tables.stage,
        "dim_manager": tables.dim_manager,
        "dim_agent": tables.dim_agent,
        "fact_call_clean": tables.fact,
        "dim_date": tables.dim_date,
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(frames: dict[str, DataFrame]) -> DataFrame:
    """Nulls per required column; 0 when clean."""
    return _union([null_counts(frames[t], t, cols) for t, cols in REQUIRED.items()])


def check_unique(frames: dict[str, DataFrame]) -> DataFrame:
    """Duplicated key values and excess rows per table."""
    return _union([key_duplicates(frames[t], t, keys) for t, keys in KEYS.items()])


def check_foreign_key(frames: dict[str, DataFrame]) -> DataFrame:
    """Orphans of the agent-to-manager and fact-to-agent references."""
    return _union(
        [
            foreign_key_orphans(
                frames["dim_agent"],
                "manager_id",
                frames["dim_manager"],
                "manager_id",
                child_name="dim_agent.manager_id",
                parent_name="dim_manager.manager_id",
            ),
            foreign_key_orphans(
                frames["fact_call_clean"],
                "agent_num",
                frames["dim_agent"],
                "agent_num",
                child_name="fact_call_clean.agent_num",
                parent_name="dim_agent.agent_num",
            ),
        ]
    )


def check_predicate(frames: dict[str, DataFrame]) -> DataFrame:
    """The assignment-status domain and positive fact durations."""
    return _union(
        [
            predicate_failures(
                frames["dim_agent"],
                "status_domain",
                "dim_agent",
                F.col("manager_assignment_status").isin(MAPPED, UNMAPPED),
            ),
            predicate_failures(
                frames["fact_call_clean"],
                "duration_positive",
                "fact_call_clean",
                F.col("duration_sec") > 0,
            ),
        ]
    )


def check_length(frames: dict[str, DataFrame]) -> DataFrame:
    """Values longer than their declared width, per column."""
    return _union([width_overruns(frames[t], t, widths) for t, widths in WIDTHS.items()])
