"""Hourly metrics that are brought up to date instead of being computed anew.

The store keeps sums per window, waterbody type and site.  Samples that arrive
later add their own sums, and only the windows they fall into get new metrics.
A load counts from the moment of its commit, with its samples, sums and metrics
at once; until then readers find the state before it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.operators.metrics import add_site_sums, combine_sites, site_sums
from waterline.plans.monthly import only_groups, read_months, replace_groups, write_months
from waterline.plans.versions import metrics_schema
from waterline.schemas import GROUP_KEY, MEASUREMENT_SCHEMA
from waterline.sources.archive import read_archive, write_archive
from waterline.sources.commits import CommitLog

CHANGED_BY = "changed_by"

log = logging.getLogger(__name__)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


class MetricsStore:
    """A raw archive with its hourly metrics, in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._commits = CommitLog(spark, f"{self._root}/_commits")
        self._sums = _ddl(site_sums(spark.createDataFrame([], MEASUREMENT_SCHEMA)))
        self._metrics = _ddl(spark.createDataFrame([], metrics_schema())) + f", {CHANGED_BY} string"

    def archive(self) -> DataFrame:
        """All samples taken in."""
        folders = self._commits.latest().get("loads", {}).values()
        return read_archive(self._spark, *folders) if folders else self._spark.createDataFrame([], MEASUREMENT_SCHEMA)

    def metrics(self) -> DataFrame:
        """The metrics of ``chemistry_metrics`` over all samples, with the load that last changed each row."""
        return read_months(self._spark, self._metrics, list(self._commits.latest().get("metrics", {}).values()))

    def add(self, load: str, samples: DataFrame) -> bool:
        """Store ``samples`` in the archive as ``load`` and take them in; False if that load is known already."""
        if load in self._commits.latest().get("loads", {}):
            return False
        folder = f"{self._root}/archive/load={uuid.uuid4().hex}"
        write_archive(samples, folder)
        return self.take_in(load, folder)

    def take_in(self, load: str, folder: str) -> bool:
        """Take in an archive folder as it stands; False if that load is known already.

        One run at a time: a load that another run committed meanwhile makes this one fail.
        """
        before = self._commits.latest()
        if load in before.get("loads", {}):
            return False
        new = write_months(site_sums(read_archive(self._spark, folder)), f"{self._root}/sums")
        sums = {month: before.get("sums", {}).get(month, []) + [path] for month, path in new.items()}
        added = read_months(self._spark, self._sums, list(new.values()))
        every = read_months(self._spark, self._sums, [path for paths in sums.values() for path in paths])
        touched = only_groups(every, added.select("window", GROUP_KEY).distinct())
        changed = combine_sites(add_site_sums(touched)).withColumn(CHANGED_BY, F.lit(load))
        stored = before.get("metrics", {})
        kept = read_months(self._spark, self._metrics, [stored[month] for month in new if month in stored])
        metrics = write_months(replace_groups(kept, changed), f"{self._root}/metrics") if new else {}

        def commit(state: dict) -> dict:
            if state != before:
                raise RuntimeError(f"another run changed {self._root} while {load} was taken in")
            return {
                "loads": {**state.get("loads", {}), load: folder},
                "sums": {**state.get("sums", {}), **sums},
                "metrics": {**state.get("metrics", {}), **metrics},
            }

        self._commits.commit(commit)
        log.info("%s changed the metrics of %s", load, ", ".join(sorted(new)) or "no month")
        return True
