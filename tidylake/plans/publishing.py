"""Publishing crossing deliveries only after a check.

A delivery is cleaned into a staging folder of its own. If it passes, the table is told to
read that folder, which is one step in the catalog: readers find either the delivery
before or the new one, also if the job fails half way. Refused and replaced folders stay for
a retention job to remove.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidylake.operators.cleaning import clean_crossings
from tidylake.plans import catalog, jobs
from tidylake.plans.lake import Lake
from tidylake.session import new_run_name

LEAST_SHARE = 0.95  # of the yield of the delivery published last
_YIELD = "published_yield"


class Delivery(NamedTuple):
    raw_rows: int
    cleaned_rows: int
    published: bool


def publish_crossings(spark: SparkSession, raw: DataFrame, lake: Lake, table: str, source: str,
                      least_share: float = LEAST_SHARE) -> Delivery:
    """Clean a delivery and publish it as ``table`` if it has rows and keeps nearly as large a
    share of its lines as the one before. Appends one run record either way."""
    staged = f"{lake.root}/staging/border_crossing/{new_run_name()}"
    raw_rows, cleaned_rows = jobs.audited_write(spark, lake, jobs.CROSSINGS_JOB, source, raw, clean_crossings, staged)
    share = cleaned_rows / raw_rows if raw_rows else 0.0
    exists = catalog.table_exists(spark, table)
    before = float(catalog.table_property(spark, table, _YIELD) or 0) if exists else 0.0
    if not cleaned_rows or share < least_share * before:
        return Delivery(raw_rows, cleaned_rows, False)
    if exists:
        catalog.point_table(spark, table, staged)
    else:
        catalog.register_table(spark, table, staged)
    catalog.set_property(spark, table, _YIELD, repr(share))
    return Delivery(raw_rows, cleaned_rows, True)
