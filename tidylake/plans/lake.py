"""Folder layout of one lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidylake.session import new_run_dir

DATABASE = "data_warehouse"
CROSSINGS_TABLE = f"{DATABASE}.border_crossing"
WORKS_TABLE = f"{DATABASE}.works"


@dataclass(frozen=True)
class Lake:
    """Zones of a lake under one root: ``raw`` is only appended to, ``cleaned``
    is rebuilt by each cleaning run, and ``exports``, ``audit`` and ``state``
    hold reports, the run log and incremental state."""
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/raw/works"

    @property
    def crossings_clean(self) -> str:
        return f"{self.root}/cleaned/border_crossing"

    @property
    def works_clean(self) -> str:
        return f"{self.root}/cleaned/works"

    @property
    def crossings_by_year(self) -> str:
        return f"{self.root}/cleaned/border_crossing_by_year"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit/run_audit"

    def exports(self, report: str) -> str:
        return f"{self.root}/exports/{report}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def new_lake(spark: SparkSession, label: str = "lake") -> Lake:
    """A fresh lake folder under the session's shared workspace."""
    return Lake(new_run_dir(spark, label))
