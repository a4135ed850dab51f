"""Runnable jobs: each reads the raw extracts from a folder and returns one result table.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root``
holds one Parquet file per raw extract (``patients.parquet``, ...). The
result is lazy; the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.plans import ClinicalPipeline
from vigil.plans import gas as gas_plan
from vigil.plans import constraints, quality, reports
from vigil.sources.tables import read_source


def _pipeline(spark: SparkSession, root: str) -> ClinicalPipeline:
    return ClinicalPipeline.from_parquet(spark, root)


def build_cohort(spark: SparkSession, root: str) -> DataFrame:
    """One row per ICU stay with observed bounds, demographics, outcomes and exclusion flags."""
    return _pipeline(spark, root).cohort


def hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense hourly grid from 24 hours before to the end of each included stay."""
    return _pipeline(spark, root).grid


def hourly_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of eight vital signs per included stay."""
    return _pipeline(spark, root).vitals


def hourly_gcs(spark: SparkSession, root: str) -> DataFrame:
    """Best coma-scale assessment per included stay and hour."""
    return _pipeline(spark, root).gcs


def hourly_labs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of nineteen laboratory measures per admission of an included stay."""
    return _pipeline(spark, root).labs


def hourly_urine(spark: SparkSession, root: str) -> DataFrame:
    """Net hourly urine volume per included stay."""
    return _pipeline(spark, root).urine


def blood_gas_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per admission and blood-gas sample time."""
    return _pipeline(spark, root).blood_gas


def latest_spo2_before_gas(spark: SparkSession, root: str) -> DataFrame:
    """Latest charted SpO2 in the two hours up to each candidate gas sample."""
    p = _pipeline(spark, root)
    out = gas_plan.latest_spo2_before_gas(p.gas_samples, p.sources.chartevents)
    return out.select("hadm_id", "charttime", "hr", "spo2")


def latest_fio2_before_gas(spark: SparkSession, root: str) -> DataFrame:
    """Latest charted FiO2 in the four hours up to each candidate gas sample."""
    p = _pipeline(spark, root)
    out = gas_plan.latest_fio2_before_gas(p.gas_samples, p.sources.chartevents)
    return out.select("hadm_id", "charttime", "hr", "fio2_chartevents")


def arterial_specimen_score(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each candidate gas sample is arterial."""
    p = _pipeline(spark, root)
    return p.scored_gas.select("hadm_id", "charttime", "hr", "specimen", "spo2", "fio2_chartevents",
                               "specimen_prob")


def arterial_blood_gas(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arterial blood gases per admission."""
    return _pipeline(spark, root).arterial_gas


def hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Forty measures per included stay-hour."""
    return _pipeline(spark, root).panel


def stay_features_6h(spark: SparkSession, root: str) -> DataFrame:
    """Per-stay summaries of the panel over hours 0 to 6."""
    return _pipeline(spark, root).features(6)


def stay_features_12h(spark: SparkSession, root: str) -> DataFrame:
    """Per-stay summaries of the panel over hours 0 to 12."""
    return _pipeline(spark, root).features(12)


def stay_features_24h(spark: SparkSession, root: str) -> DataFrame:
    """Per-stay summaries of the panel over hours 0 to 24."""
    return _pipeline(spark, root).features(24)


def sequence_input(spark: SparkSession, root: str) -> DataFrame:
    """Hourly vitals for hours 0 to 6 of each included stay with the death label."""
    return _pipeline(spark, root).sequence_input


def death_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Three-class time-to-death label of included stays that died in hospital."""
    return _pipeline(spark, root).death_labels


def cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stays and patients before and after exclusions."""
    return reports.cohort_counts(_pipeline(spark, root).cohort)


def age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of patient age in the study cohort."""
    return reports.age_summary(_pipeline(spark, root).cohort)


def stays_per_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of ICU stays per study-cohort patient."""
    return reports.stays_per_patient_summary(_pipeline(spark, root).cohort)


def gender_shares(spark: SparkSession, root: str) -> DataFrame:
    """Study-cohort patients per gender with shares."""
    return reports.gender_shares(_pipeline(spark, root).cohort)


def top_ethnicities(spark: SparkSession, root: str) -> DataFrame:
    """The five most common ethnicities among study-cohort patients."""
    return reports.top_ethnicities(_pipeline(spark, root).cohort)


def admission_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Study-cohort stays per admission type with shares."""
    return reports.admission_type_shares(_pipeline(spark, root).cohort)


def admission_type_mode(spark: SparkSession, root: str) -> DataFrame:
    """Patients by their most frequent admission type."""
    return reports.admission_type_mode(_pipeline(spark, root).cohort)


def mortality_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of study-cohort stays ending in in-hospital death, and of survivors."""
    return reports.mortality_rate(_pipeline(spark, root).cohort)


def death_time_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of time from ICU start to in-hospital death in hours and days."""
    return reports.death_time_summary(_pipeline(spark, root).death_labels)


def death_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """In-hospital deaths per whole day from ICU start."""
    return reports.death_time_histogram(_pipeline(spark, root).death_labels)


def death_time_box(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of hours to in-hospital death."""
    return reports.death_time_box(_pipeline(spark, root).death_labels)


def death_class_sizes(spark: SparkSession, root: str) -> DataFrame:
    """In-hospital deaths per death-time class."""
    return reports.death_class_sizes(_pipeline(spark, root).death_labels)


def hourly_labs_by_stay(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of nineteen laboratory measures per included stay."""
    return _pipeline(spark, root).labs_by_stay


def gas_samples_by_stay(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arterial blood gases per included stay."""
    return _pipeline(spark, root).gas_by_stay


def cohort_exclusion_report(spark: SparkSession, root: str) -> DataFrame:
    """Stays that each exclusion flag removes from the study cohort, alone and with others."""
    return reports.cohort_exclusion_report(_pipeline(spark, root).cohort)


def _all_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, root, name) for name in constraints.KEYS}


def check_source_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw extracts that break a key or a reference between tables."""
    return constraints.check_source_constraints(_all_sources(spark, root))


def item_use_report(spark: SparkSession, root: str) -> DataFrame:
    """Item codes per event table with their rows and whether any measure reads them."""
    return constraints.item_use_report(_all_sources(spark, root))


def vital_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid, out-of-range, unreadable and error chart rows per vital measure and item."""
    return quality.vital_range_report(read_source(spark, root, "chartevents"))


def approx_item_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of chart values per item."""
    return quality.approx_item_quantiles(read_source(spark, root, "chartevents"))


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients, admissions and stays with chart rows per item."""
    return quality.approx_distinct_entities(read_source(spark, root, "chartevents"))


def train_test_split(spark: SparkSession, root: str, seed: int = 200) -> DataFrame:
    """Seeded 80/20 split of the 6-hour feature stays into train and test."""
    from vigil.models import prep
    return prep.train_test_split(_pipeline(spark, root).features(6), "icustay_id", 0.2, seed)


def entity_split(spark: SparkSession, root: str, seed: int = 200) -> DataFrame:
    """Seeded 60/20/20 split of the sequence-input stays into train, validation and test."""
    from vigil.models import prep
    return prep.entity_split(_pipeline(spark, root).sequence_input, "icustay_id", (0.6, 0.2, 0.2), seed)


def pivot_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per vital sign, one row per stay with its values at hours 0 to 6 and the death label."""
    from vigil.models import prep
    from vigil.plans import specs
    return prep.pivot_hours(_pipeline(spark, root).sequence_input, specs.SEQUENCE_SIGNALS, specs.SEQUENCE_HOURS)


def sequence_tensor(spark: SparkSession, root: str) -> DataFrame:
    """One ordered 7 x 6 matrix of hourly vitals per stay with the death label."""
    from vigil.models import prep
    from vigil.plans import specs
    return prep.sequence_tensor(_pipeline(spark, root).sequence_input, specs.SEQUENCE_SIGNALS,
                                specs.SEQUENCE_HOURS)


def load_source_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed ingest of the seven raw extracts with quarantine and repeat collapse; one row per table."""
    from vigil.session import scratch_path
    from vigil.sources.ingest import load_source_tables as load

    return load(spark, root, out_root or scratch_path(spark, "sources"))


def _derived_root(spark: SparkSession, root: str) -> str:
    """Where the derived tables of a folder of extracts are kept if the caller names no place."""
    from hashlib import sha256

    from vigil.session import scratch_path

    return scratch_path(spark, "derived", sha256(root.rstrip("/").encode()).hexdigest()[:16])


def refresh_derived_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the twelve derived tables in dependency order; one row per table with its row count."""
    from vigil.plans.refresh import refresh_derived_tables as refresh
    from vigil.sources.tables import Sources

    return refresh(spark, Sources.from_parquet(spark, root), out_root or _derived_root(spark, root))


def query_stored_tables(spark: SparkSession, root: str, question: str | None = None) -> DataFrame:
    """Answer a question in SQL over the stored derived tables, which are built first."""
    from vigil.plans import refresh

    refresh_derived_tables(spark, root)
    return refresh.ask(spark, _derived_root(spark, root), *[question] if question else [])


__all__ = [name for name, obj in dict(globals()).items()
           if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__]
