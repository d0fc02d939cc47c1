"""The warehouse tables of one run, built lazily from the raw sources.

Nothing here runs a job: each property is a DataFrame plan, built once per
object. Jobs that act on several of them more than once (a gate, then
writes) persist or write the shared part themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from switchyard.plans import staging, warehouse
from switchyard.sources.feeds import CallSources
from switchyard.sources.sinks import stash


@dataclass
class WarehouseTables:
    """Plans for staging, rejects, the fact and the dimensions of one run.

    ``tie`` chooses which arrival wins a version tie: ``"last"`` for the
    warehouse fact, ``"first"`` for the nightly script extract.
    """

    sources: CallSources
    run_ts: datetime = field(default_factory=lambda: datetime.now().replace(microsecond=0))
    tie: str = "last"

    @cached_property
    def parsed(self) -> DataFrame:
        return staging.parsed_lines(self.sources)

    @cached_property
    def stage(self) -> DataFrame:
        return staging.stage_raw(self.parsed, self.run_ts)

    @cached_property
    def rejects(self) -> DataFrame:
        return staging.rejected_rows(self.parsed)

    @cached_property
    def competing(self) -> DataFrame:
        return staging.candidates(self.parsed)

    @cached_property
    def fact(self) -> DataFrame:
        lines = staging.competing_lines(self.parsed)
        return warehouse.build_fact(lines, self.run_ts, tie=self.tie)

    @cached_property
    def org_lines(self) -> DataFrame:
        return warehouse.current_org_lines(self.sources.org_chart)

    @property
    def managers(self) -> DataFrame:
        return self.sources.managers

    @cached_property
    def dim_manager(self) -> DataFrame:
        return warehouse.dim_manager(self.sources.managers)

    @cached_property
    def dim_agent(self) -> DataFrame:
        return warehouse.dim_agent(self.fact, self.org_lines)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.fact)

    @cached_property
    def model(self) -> DataFrame:
        return warehouse.model_join(self.fact, self.org_lines, self.sources.managers)

    def with_fact(self, fact: DataFrame) -> WarehouseTables:
        """A copy whose fact (and everything derived from it) is ``fact``,
        for instance the fact as written and read back."""
        other = WarehouseTables(self.sources, self.run_ts, self.tie)
        other.__dict__["fact"] = fact
        return other

    def with_parsed(self, folder: str) -> WarehouseTables:
        """A copy whose parsed lines are written to ``folder``. Versions are then
        ranked from small files, not from the feeds' own, which may be large."""
        other = WarehouseTables(self.sources, self.run_ts, self.tie)
        other.__dict__["parsed"] = stash(self.parsed, f"{folder}/parsed")
        other.__dict__["fact"] = warehouse.build_fact(other.competing, other.run_ts, tie=other.tie)
        return other

    def written(self, folder: str) -> WarehouseTables:
        """A copy whose parsed lines and fact are written to ``folder``, for jobs
        that read several tables: the feeds are parsed once."""
        other = self.with_parsed(folder)
        other.__dict__["fact"] = stash(other.fact, f"{folder}/fact")
        return other
