"""Hourly panel, stay feature tables and sequence-model input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.reshape import horizon_aggregate
from vigil.operators.temporal import join_panel
from vigil.plans import specs

PANEL_COLUMNS = [
    "subject_id", "hadm_id", "icustay_id", "hr", "heartrate", "sysbp", "diabp", "meanbp", "resprate",
    "gcs", "gcseyes", "gcsverbal", "gcsmotor", "endotrachflag", "bg_po2", "bg_pco2", "bg_pao2fio2ratio",
    "bg_ph", "bg_baseexcess", "bg_totalco2", "bg_carboxyhemoglobin", "bg_methemoglobin", "aniongap",
    "albumin", "bands", "bicarbonate", "bilirubin", "bun", "calcium", "chloride", "creatinine", "glucose",
    "hematocrit", "hemoglobin", "inr", "lactate", "platelet", "potassium", "ptt", "sodium", "spo2", "tempc",
    "wbc", "urineoutput",
]

SEQUENCE_INPUT_COLUMNS = ["icustay_id", "hr"] + list(specs.SEQUENCE_SIGNALS) + ["hospital_expire_flag"]


def _prefixed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(prefix + c) for c in df.columns if c not in keys])


def hourly_panel(grid: DataFrame, vitals: DataFrame, gcs: DataFrame, urine: DataFrame, labs: DataFrame,
                 arterial: DataFrame) -> DataFrame:
    """Forty measures per grid row: left joins on (stay, hr) and (admission, hr), merged by source priority."""
    stay_keys, adm_keys = ["icustay_id", "hr"], ["hadm_id", "hr"]
    gas_cols = sorted({c for c in specs.PANEL_GAS_COPIES} | {"calcium"}
                      | {col for srcs in specs.PANEL_PRIORITY.values() for s, col in srcs if s == "gas"})
    parts = [
        (_prefixed(vitals, stay_keys, "vit_"), stay_keys),
        (gcs.select(*stay_keys, *specs.PANEL_GCS), stay_keys),
        (urine.select(*stay_keys, "urineoutput"), stay_keys),
        (_prefixed(labs, adm_keys, "lab_"), adm_keys),
        (_prefixed(arterial.select(*adm_keys, *gas_cols), adm_keys, "gas_"), adm_keys),
    ]
    joined = join_panel(grid, parts)
    merged = {}
    for name in specs.PANEL_VITALS:
        merged[name] = F.col("vit_" + name)
    for name in specs.PANEL_GAS_COPIES:
        merged["bg_" + name] = F.col("gas_" + name)
    merged["calcium"] = F.col("gas_calcium")
    for name in specs.PANEL_LAB_ONLY:
        merged[name] = F.col("lab_" + name)
    prefix = {"lab": "lab_", "gas": "gas_", "vit": "vit_"}
    for name, sources in specs.PANEL_PRIORITY.items():
        merged[name] = F.coalesce(*[F.col(prefix[s] + c) for s, c in sources])
    out = []
    for c in PANEL_COLUMNS:
        out.append(merged[c].alias(c) if c in merged else F.col(c))
    return joined.select(*out)


def stay_features(panel: DataFrame, cohort: DataFrame, horizon: int) -> DataFrame:
    """One row per stay: mean/max/min of 39 measures and summed urine over hours 0..horizon.

    The panel is aggregated first and then joined to the cohort for the
    outcome and static columns, so the join sees one row per stay.
    """
    summaries = specs.feature_summaries()
    agg = horizon_aggregate(panel, ["subject_id", "hadm_id", "icustay_id"], "hr", 0, horizon, summaries)
    agg = agg.select("subject_id", "hadm_id", "icustay_id",
                     *[F.col(name).cast("double").alias(name) for name, _, _ in summaries])
    stay_cols = ["dbsource", *specs.FEATURE_OUTCOMES, *specs.FEATURE_STATIC]
    joined = agg.join(cohort.select("icustay_id", *stay_cols), "icustay_id")
    return joined.select("subject_id", "hadm_id", "icustay_id", *stay_cols,
                         *[name for name, _, _ in summaries])


def sequence_input(panel: DataFrame, cohort: DataFrame, hours=specs.SEQUENCE_HOURS) -> DataFrame:
    """Panel vitals for the sequence hours of each stay with its in-hospital death label."""
    rows = panel.filter((F.col("hr") >= min(hours)) & (F.col("hr") <= max(hours)))
    rows = rows.select("icustay_id", "hr", *specs.SEQUENCE_SIGNALS)
    return rows.join(cohort.select("icustay_id", "hospital_expire_flag"), "icustay_id").select(
        *SEQUENCE_INPUT_COLUMNS)

