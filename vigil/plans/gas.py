"""Blood gases: per-sample table, recent charted SpO2/FiO2, arterial-specimen score and hourly arterial gas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.clinical import logistic_score, oxygenation
from vigil.functions.clock import relative_hour
from vigil.operators.cleaning import drop_errors, select_items
from vigil.operators.reshape import ambiguity_count, drop_ambiguous, pivot_events
from vigil.operators.temporal import asof_join, latest_in_bucket
from vigil.plans import specs
from vigil.plans.cohort import included

GAS_MEASURES = [m.name for m in specs.BLOOD_GAS]
BLOOD_GAS_COLUMNS = ["hadm_id", "charttime", "specimen", "intubated"] + GAS_MEASURES
ARTERIAL_COLUMNS = [
    "hadm_id", "hr", "charttime", "specimen", "specimen_pred", "specimen_prob", "po2", "so2", "spo2",
    "pco2", "fio2", "fio2_chartevents", "aado2", "aado2_calc", "pao2fio2ratio", "requiredo2", "peep",
    "o2flow", "ph", "baseexcess", "bicarbonate", "totalco2", "hematocrit", "hemoglobin",
    "carboxyhemoglobin", "methemoglobin", "chloride", "calcium", "sodium", "potassium", "lactate",
    "glucose", "temperature", "intubated", "tidalvolume", "ventilationrate", "ventilator",
]


def blood_gas_samples(labevents: DataFrame) -> DataFrame:
    """One row per (admission, sample time) with specimen, intubation text and 26 gas means.

    Samples carrying two or more specimen labels (repeats included) are
    dropped as ambiguous. Rows without an admission form their own group.
    """
    lab = select_items(labevents.select("hadm_id", "charttime", "itemid", "value", "valuenum"),
                       specs.BLOOD_GAS_ITEMS)
    item = F.col("itemid")
    grouped = pivot_events(lab, ["hadm_id", "charttime"], specs.BLOOD_GAS, extra=[
        F.max(F.when(item == specs.SPECIMEN_ITEM, F.col("value"))).alias("specimen"),
        F.max(F.when(item == specs.INTUBATED_ITEM, F.col("value"))).alias("intubated"),
        ambiguity_count("itemid", specs.SPECIMEN_ITEM).alias("_labels"),
    ])
    return drop_ambiguous(grouped, "_labels", 2).select(*BLOOD_GAS_COLUMNS)


def gas_candidates(gas: DataFrame, cohort: DataFrame) -> DataFrame:
    """Samples with a pO2 whose admission has an included stay, with ``hr`` from that stay.

    When an admission has several included stays, the lowest stay id anchors ``hr``.
    """
    anchors = (included(cohort).groupBy("hadm_id")
               .agg(F.min_by("intime", "icustay_id").alias("_intime")))
    samples = gas.filter(F.col("po2").isNotNull()).join(anchors, "hadm_id")
    return samples.withColumn("hr", relative_hour("charttime", "_intime")).drop("_intime")


def chart_spo2(chartevents: DataFrame) -> DataFrame:
    """Charted pulse oximetry averaged per (admission, time), valid in (0, 100]."""
    ev = select_items(chartevents.select("hadm_id", "itemid", "charttime", "valuenum", "error"),
                      specs.CHART_SPO2.items)
    ev = drop_errors(ev, "error").filter((F.col("valuenum") > 0) & (F.col("valuenum") <= 100))
    return ev.groupBy("hadm_id", "charttime").agg(F.avg("valuenum").alias("spo2"))


def chart_fio2(chartevents: DataFrame) -> DataFrame:
    """Charted inspired oxygen in percent, max per (admission, time); times without a positive value drop."""
    ev = select_items(chartevents.select("hadm_id", "itemid", "charttime", "valuenum", "error"),
                      specs.CHART_FIO2_ITEMS)
    ev = drop_errors(ev, "error").filter((F.col("valuenum") > 0) & (F.col("valuenum") < 100))
    out = pivot_events(ev, ["hadm_id", "charttime"], [specs.CHART_FIO2])
    return out.filter(F.col("fio2_chartevents") > 0)


def _charted_for(events: DataFrame, samples: DataFrame) -> DataFrame:
    # only admissions that have candidate samples can match
    return events.join(samples.select("hadm_id").distinct(), "hadm_id", "left_semi")


def latest_spo2_before_gas(samples: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Each candidate sample with the latest charted SpO2 in the 2 hours up to it (NULL if none)."""
    spo2 = _charted_for(chart_spo2(chartevents), samples)
    return asof_join(samples, spo2, "hadm_id", "charttime", "charttime", ["spo2"],
                     specs.SPO2_LOOKBACK_HOURS * 3600)


def latest_fio2_before_gas(samples: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Each candidate sample with the latest charted FiO2 in the 4 hours up to it (NULL if none)."""
    fio2 = _charted_for(chart_fio2(chartevents), samples)
    return asof_join(samples, fio2, "hadm_id", "charttime", "charttime", ["fio2_chartevents"],
                     specs.FIO2_LOOKBACK_HOURS * 3600)


def arterial_specimen_score(samples_with_chart: DataFrame) -> DataFrame:
    """Add ``specimen_prob``: the fixed logistic model's probability that the sample is arterial."""
    terms = [("po2", specs.ARTERIAL_PO2_COEF, None, None)] + list(specs.ARTERIAL_TERMS)
    return samples_with_chart.withColumn("specimen_prob", logistic_score(specs.ARTERIAL_INTERCEPT, terms))


def scored_samples(samples: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Candidate samples with recent SpO2, recent FiO2 and the arterial probability."""
    with_spo2 = latest_spo2_before_gas(samples, chartevents)
    with_fio2 = latest_fio2_before_gas(with_spo2, chartevents)
    return arterial_specimen_score(with_fio2)


def arterial_blood_gas(scored: DataFrame, threshold: float = specs.ARTERIAL_THRESHOLD, key: str = "hadm_id") -> DataFrame:
    """Hourly arterial gases per admission, or per another ``key`` of the samples.

    Within each (``key``, hr) only the latest samples are kept, and then only
    those labelled arterial or scored above ``threshold``, so a later venous
    sample hides an earlier arterial one. Adds the predicted specimen, the
    alveolar-arterial gradient and the P/F ratio.
    """
    latest = latest_in_bucket(scored, [key, "hr"], "charttime")
    prob = F.col("specimen_prob")
    kept = latest.filter((F.col("specimen") == "ART") | (prob > threshold))
    f = F.coalesce(F.col("fio2"), F.col("fio2_chartevents"))
    gradient, ratio = oxygenation("po2", "pco2", f)
    out = (kept.withColumn("specimen_pred", F.coalesce(F.col("specimen"), F.when(prob > threshold, F.lit("ART"))))
           .withColumn("aado2_calc", gradient).withColumn("pao2fio2ratio", ratio))
    return out.select(*dict.fromkeys([key, *ARTERIAL_COLUMNS]))


def arterial_gas_by_stay(scored: DataFrame, cohort: DataFrame) -> DataFrame:
    """Hourly arterial gases per included stay, in hours from that stay's own start.

    Every stay of an admission sees all its samples, so a stay's rows do not depend on the other stays.
    """
    stays = included(cohort).select("hadm_id", "icustay_id", F.col("intime").alias("_intime"))
    samples = scored.drop("hr").join(stays, "hadm_id").withColumn("hr", relative_hour("charttime", "_intime"))
    return arterial_blood_gas(samples, key="icustay_id")
