"""Data lake layout: zone locations and their catalog database names."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import SparkSession

from tallylake import workspace
from tallylake.sources import files
from tallylake.sources.catalog import Zone
from tallylake.sources.landing import LandingZone

log = logging.getLogger(__name__)


class Lake:
    """The data lake zones under one root, which may be any URI that Spark can write to.

    ``landing`` holds CSV snapshots, ``curated`` typed Parquet, ``presentation`` the reports,
    ``quarantine`` rejected records, ``archive`` the rows of inactive customers and ``source``
    exact copies of the source tables. All zones except ``landing`` are registered as catalog
    databases with names such as ``<name>_curated``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        name: str = "sales",
        landing_prefix: str = "landing",
        curated_prefix: str = "curated",
        presentation_prefix: str = "presentation",
        quarantine_prefix: str = "quarantine",
    ) -> None:
        self.spark = spark
        self.name = name
        self.root = files.qualify_uri(spark, root)
        self.landing = LandingZone(spark, f"{self.root}/{landing_prefix}")
        self.curated = self._zone("curated", curated_prefix)
        self.presentation = self._zone("presentation", presentation_prefix)
        self.quarantine = self._zone("quarantine", quarantine_prefix)
        self.archive = self._zone("archive", "archive")
        self.source = self._zone("source", "source")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with unique database names in the shared checkpoint directory."""
        name = f"sales_{uuid4().hex}"
        lake = cls(spark, f"{workspace.get_checkpoint_dir(spark)}/{name}", name=name)
        log.info("writing to a new lake at %s", lake.root)
        return lake

    def restore_catalog(self) -> None:
        """Register every stored table that is missing from this session's catalog."""
        for zone in (
            self.curated,
            self.presentation,
            self.quarantine,
            self.archive,
            self.source,
        ):
            zone.restore()

    def state(self, job: str) -> str:
        """Return the path of the progress records and checkpoints that ``job`` needs to resume."""
        return f"{self.root}/state/{job}"

    def state_zone(self, job: str) -> Zone:
        """Return the zone that holds a job's state tables."""
        return self._zone(f"state_{job}", f"state/{job}/tables")

    def _zone(self, zone_name: str, prefix: str) -> Zone:
        return Zone(self.spark, f"{self.name}_{zone_name}", f"{self.root}/{prefix}")
