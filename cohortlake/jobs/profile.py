"""Job instrumentation: metrics observed during table writes, and per-phase timings."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cohortlake.operators.shaping import alias_columns
from cohortlake.sources import files

log = logging.getLogger(__name__)

PROFILE_FILE = "profile.json"


class MetricsObserver:
    """Collects aggregate metrics with ``DataFrame.observe`` while a plan runs, avoiding a second pass over the data.

    Metrics observed after the plan's last shuffle are exact, since Spark counts each task of the final stage once.
    Metrics observed earlier may be double-counted if a stage is retried after a failure.
    """

    def __init__(self) -> None:
        self._watched: list[tuple[Observation, list[str]]] = []

    def watch(self, df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
        """Return ``df`` with an observation attached for ``metrics``. The rows are unchanged."""
        observation = Observation()
        self._watched.append((observation, list(metrics)))
        return df.observe(observation, *alias_columns(metrics))

    def figures(self) -> dict[str, Any]:
        """Return all observed metrics once the plan has run. Metrics over empty input default to 0."""
        metrics: dict[str, Any] = {}
        for observation, names in self._watched:
            try:
                observed = observation.get
            except Py4JJavaError:
                # Spark prunes a plan branch that turns out to be empty, along with its observation.
                observed = {}
            metrics |= {name: observed.get(name) or 0 for name in names}
        return metrics


class Profile:
    """Records the duration and metrics of each phase of a job run."""

    def __init__(self, job: str) -> None:
        self.job = job
        self.phases: list[dict[str, Any]] = []
        self._started = time.perf_counter()

    @contextmanager
    def phase(self, name: str) -> Iterator[dict[str, Any]]:
        """Time a block and record any metrics it adds to the yielded dictionary."""
        start_time = time.perf_counter()
        metrics: dict[str, Any] = {}
        yield metrics
        seconds = round(time.perf_counter() - start_time, 3)
        self.phases.append({"phase": name, "seconds": seconds, **metrics})
        log.info(
            "%s: %s took %.1f s%s",
            self.job,
            name,
            seconds,
            "".join(f"; {k}: {v}" for k, v in metrics.items()),
        )

    def figures(self) -> dict[str, Any]:
        """Return the metrics from all phases, keeping the last value for duplicate names."""
        return {name: value for phase in self.phases for name, value in phase.items()}

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the profile as JSON alongside the run's tables."""
        seconds = round(time.perf_counter() - self._started, 3)
        document = {"job": self.job, "seconds": seconds, "phases": self.phases}
        files.write_json(spark, f"{folder}/{PROFILE_FILE}", document)
