"""The clinical pipeline as one object with lazily built, shareable stages.

Each property returns a DataFrame built once per pipeline object, so every
consumer of a stage shares it. The cohort and the panel are each read by many
later stages, so by default they are materialized once (as Parquet in the
shared checkpoint folder); everything else stays lazy.
``ClinicalPipeline.from_parquet`` reads the raw extracts from a folder;
:mod:`vigil.plans.refresh` writes every stage as a table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vigil.plans import cohort as cohort_plan
from vigil.plans import gas as gas_plan
from vigil.plans import hourly as hourly_plan
from vigil.plans import panel as panel_plan
from vigil.session import cut_lineage
from vigil.sources.tables import Sources


class ClinicalPipeline:
    """Raw extracts in, cohort / hourly tables / panel / features out."""

    def __init__(self, sources: Sources, overrides: dict[str, DataFrame] | None = None,
                 materialize: bool = True):
        self.sources = sources
        # stages already stored elsewhere (read back instead of recomputed)
        self._overrides = dict(overrides or {})
        self.materialize = materialize

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str, materialize: bool = True) -> "ClinicalPipeline":
        return cls(Sources.from_parquet(spark, root), materialize=materialize)

    def _shared(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.materialize else df

    def _stage(self, name: str, build) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return build()

    @cached_property
    def cohort(self) -> DataFrame:
        s = self.sources
        return self._stage("cohort", lambda: self._shared(cohort_plan.build_cohort(
            s.patients, s.admissions, s.icustays, s.chartevents)))

    @cached_property
    def grid(self) -> DataFrame:
        return self._stage("grid", lambda: cohort_plan.hourly_grid(self.cohort))

    @cached_property
    def vitals(self) -> DataFrame:
        return self._stage("vitals", lambda: hourly_plan.hourly_vitals(self.sources.chartevents, self.cohort))

    @cached_property
    def gcs(self) -> DataFrame:
        return self._stage("gcs", lambda: hourly_plan.hourly_gcs(self.sources.chartevents, self.cohort))

    @cached_property
    def labs(self) -> DataFrame:
        return self._stage("labs", lambda: hourly_plan.hourly_labs(self.sources.labevents, self.cohort))

    @cached_property
    def urine(self) -> DataFrame:
        return self._stage("urine", lambda: hourly_plan.hourly_urine(self.sources.outputevents, self.cohort))

    @cached_property
    def blood_gas(self) -> DataFrame:
        return self._stage("blood_gas", lambda: gas_plan.blood_gas_samples(self.sources.labevents))

    @cached_property
    def gas_samples(self) -> DataFrame:
        # stored once, as both look-backs into the chart read it
        return self._shared(gas_plan.gas_candidates(self.blood_gas, self.cohort))

    @cached_property
    def scored_gas(self) -> DataFrame:
        return gas_plan.scored_samples(self.gas_samples, self.sources.chartevents)

    @cached_property
    def arterial_gas(self) -> DataFrame:
        return self._stage("arterial_gas", lambda: gas_plan.arterial_blood_gas(self.scored_gas))

    @cached_property
    def labs_by_stay(self) -> DataFrame:
        return hourly_plan.hourly_labs_by_stay(self.sources.labevents, self.cohort)

    @cached_property
    def gas_by_stay(self) -> DataFrame:
        return gas_plan.arterial_gas_by_stay(self.scored_gas, self.cohort)

    @cached_property
    def panel(self) -> DataFrame:
        return self._stage("panel", lambda: self._shared(panel_plan.hourly_panel(
            self.grid, self.vitals, self.gcs, self.urine, self.labs, self.arterial_gas)))

    def features(self, horizon: int = 6) -> DataFrame:
        return self._stage(f"features_{horizon}h",
                           lambda: panel_plan.stay_features(self.panel, self.cohort, horizon))

    @cached_property
    def sequence_input(self) -> DataFrame:
        return panel_plan.sequence_input(self.panel, self.cohort)

    @cached_property
    def death_labels(self) -> DataFrame:
        return cohort_plan.death_time_labels(self.cohort)
