"""A sales data lake on Spark: ingest source tables, curate them, and publish reports for SQL."""

from tallylake.lake import Lake
from tallylake.operators.schema import Coercion, Lineage
from tallylake.session import build_session

__all__ = ["Coercion", "Lake", "Lineage", "build_session"]
