"""Validate a landed snapshot against all source constraints and store the violations."""

from __future__ import annotations

from tallylake.concurrency import for_each
from tallylake.lake import Lake
from tallylake.quality import landed

CHECKS = {
    "primary_key_violations": landed.primary_key_violations,
    "foreign_key_violations": landed.foreign_key_violations,
    "column_rule_violations": landed.column_rule_violations,
}


def audit_landing(lake: Lake) -> dict[str, int]:
    """Write each check's violations to a quarantine table and return the row count per check."""
    records_df = landed.read_snapshot_records(lake.landing)

    def run_check(name: str) -> int:
        return lake.quarantine.overwrite(name, CHECKS[name](records_df)).count()

    return dict(zip(CHECKS, for_each(lake.spark, CHECKS, run_check)))
