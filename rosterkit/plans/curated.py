"""One-shot builds of the curated provider tables over a whole landing feed.

The whole feed is treated as one delivery processed at the latest run time of the
delivery log. Each ``build_*`` job writes its table (full refresh) and returns it.

The validated table is the shared intermediate: clean, rejects, file quality and
the dimension all derive from it. It is written once per session and landing
folder and read back by every later job, instead of re-running standardisation
and the rules inside each of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterkit.plans import layers
from rosterkit.sources.sinks import file_stamps
from rosterkit.plans.inputs import RosterInputs, load_inputs, materialize
from rosterkit.sources.landing import spread_for_cpu


@dataclass
class OneShot:
    """Lazy curated tables of a one-shot build."""

    inputs: RosterInputs
    shared: Callable[[], DataFrame] | None = None

    @cached_property
    def bronze(self) -> DataFrame:
        return layers.bronze_rows(self.inputs.feed, self.inputs.run_ts)

    @cached_property
    def validated_plan(self) -> DataFrame:
        """The validated rows as a plan over the landing feed (not written)."""
        return layers.validated_rows(spread_for_cpu(self.bronze, "bronze_record_key"), self.inputs.run_ts)

    @cached_property
    def validated(self) -> DataFrame:
        return self.validated_plan if self.shared is None else self.shared()

    @cached_property
    def rejects(self) -> DataFrame:
        return layers.reject_rows(self.validated, self.inputs.run_ts)

    @cached_property
    def clean(self) -> DataFrame:
        return layers.clean_rows(self.validated)

    @cached_property
    def dimension(self) -> DataFrame:
        return layers.dimension_rows(self.clean, self.inputs.run_ts)

    @cached_property
    def file_quality(self) -> DataFrame:
        return layers.file_quality_rows(self.validated, self.inputs.run_ts)

    @cached_property
    def reject_summary(self) -> DataFrame:
        return layers.reject_summary_rows(self.rejects, self.inputs.run_ts)


_SHARED: dict[tuple, DataFrame] = {}


def one_shot(spark: SparkSession, folder: str, share_validated: bool = True) -> OneShot:
    """The one-shot build of ``folder``; the validated table is written once and reused."""
    build = OneShot(load_inputs(spark, folder))
    if not share_validated:
        return build
    key = (spark.sparkContext.applicationId,
           file_stamps(spark, f"{folder}/provider_feed.parquet", f"{folder}/feed_batches.parquet"))

    def shared() -> DataFrame:
        if key not in _SHARED:
            _SHARED[key] = materialize(spark, build.validated_plan, "validated-shared")
        return _SHARED[key]

    build.shared = shared
    return build


def build_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze: every landed record keyed by system, file and record number, typed and stamped."""
    return materialize(spark, one_shot(spark, folder).bronze, "bronze")


def build_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Validated: every bronze record standardised, with its reason codes and validity."""
    return one_shot(spark, folder).validated


def build_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every invalid validated record with its reasons."""
    return materialize(spark, one_shot(spark, folder).rejects, "rejects")


def build_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean: the single winning valid record per NPI."""
    return materialize(spark, one_shot(spark, folder).clean, "clean")


def build_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension: one current row per NPI with a display name."""
    return materialize(spark, one_shot(spark, folder).dimension, "dimension")


def build_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """File quality: total, accepted and rejected records and reject rate per system and file."""
    return materialize(spark, one_shot(spark, folder).file_quality, "file_quality")


def build_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reject summary: rejected records per system, file and reason combination."""
    return materialize(spark, one_shot(spark, folder).reject_summary, "reject_summary")


def standardize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised identifiers, names, addresses, ZIP and phone, one row per bronze row."""
    return layers.standardized_fields(one_shot(spark, folder).bronze)
