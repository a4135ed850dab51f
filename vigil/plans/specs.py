"""Clinical item codes, plausibility bounds and model constants.

The values below are the published definitions of the measures: item codes of
both charting systems, valid ranges and unit conversions, the coma-scale
rules, the arterial-specimen logistic model and the panel source priorities.
They are data; the pipelines compile them into Spark expressions.
"""

from __future__ import annotations

from vigil.operators.cleaning import ItemRule, Measure

# Heart-rate items that define the observed bounds of an ICU stay.
HEART_RATE_ITEMS = (211, 220045)

# Hours of slack around the administrative ICU times when looking for heart-rate rows.
STAY_SLACK_HOURS = 12

# Hours before ICU start covered by the hourly grid.
GRID_LEAD_HOURS = 24

# Diagnosis texts (lower case) that mark an organ-donor account; spelled as charted.
ORGAN_DONOR_PATTERNS = ("organ doner", "doner account")

# Vital signs: items and valid open/closed ranges; temperature in Fahrenheit is converted to Celsius.
VITALS = (
    Measure("heartrate", (ItemRule((211, 220045), 0, 300),)),
    Measure("sysbp", (ItemRule((51, 442, 455, 6701, 220179, 220050), 0, 400),)),
    Measure("diabp", (ItemRule((8368, 8440, 8441, 8555, 220180, 220051), 0, 300),)),
    Measure("meanbp", (ItemRule((52, 6702, 443, 456, 220052, 220181, 225312), 0, 300),)),
    Measure("resprate", (ItemRule((618, 615, 220210, 224690), 0, 70),)),
    Measure("spo2", (ItemRule((646, 220277), 0, 100, high_closed=True),)),
    Measure("glucose", (ItemRule((807, 811, 1529, 3745, 3744, 225664, 220621, 226537), 0, None),)),
    Measure("tempc", (ItemRule((223761, 678), 70, 120, subtract=32.0, divide=1.8),
                      ItemRule((223762, 676), 10, 50))),
)

# Laboratory measures: item codes and inclusive maxima; every value must also be above 0.
LABS = (
    Measure("aniongap", (ItemRule((50868,), 0, 10000, high_closed=True),)),
    Measure("albumin", (ItemRule((50862,), 0, 10, high_closed=True),)),
    Measure("bands", (ItemRule((51144,), 0, 100, high_closed=True),)),
    Measure("bicarbonate", (ItemRule((50882,), 0, 10000, high_closed=True),)),
    Measure("bilirubin", (ItemRule((50885,), 0, 150, high_closed=True),)),
    Measure("creatinine", (ItemRule((50912,), 0, 150, high_closed=True),)),
    Measure("chloride", (ItemRule((50902,), 0, 10000, high_closed=True),)),
    Measure("glucose", (ItemRule((50931,), 0, 10000, high_closed=True),)),
    Measure("hematocrit", (ItemRule((51221,), 0, 100, high_closed=True),)),
    Measure("hemoglobin", (ItemRule((51222,), 0, 50, high_closed=True),)),
    Measure("lactate", (ItemRule((50813,), 0, 50, high_closed=True),)),
    Measure("platelet", (ItemRule((51265,), 0, 10000, high_closed=True),)),
    Measure("potassium", (ItemRule((50971,), 0, 30, high_closed=True),)),
    Measure("ptt", (ItemRule((51275,), 0, 150, high_closed=True),)),
    Measure("inr", (ItemRule((51237,), 0, 50, high_closed=True),)),
    Measure("pt", (ItemRule((51274,), 0, 150, high_closed=True),)),
    Measure("sodium", (ItemRule((50983,), 0, 200, high_closed=True),)),
    Measure("bun", (ItemRule((51006,), 0, 300, high_closed=True),)),
    Measure("wbc", (ItemRule((51300, 51301), 0, 1000, high_closed=True),)),
)

# Urine output items of both systems; 227488 is irrigant in, 227489 irrigant out.
URINE_ITEMS = (40055, 43175, 40069, 40094, 40715, 40473, 40085, 40086, 40057, 40056, 40405, 40428,
               40096, 40651, 226559, 226560, 226561, 226584, 226563, 226564, 226565, 226567, 226557,
               226558, 227488, 227489)
# Output items whose positive values are inflows and are negated.
URINE_NEGATED_ITEMS = (227488,)

# Coma-scale components: (eyes, verbal, motor) item codes of both systems.
GCS_EYES_ITEMS = (184, 220739)
GCS_VERBAL_ITEMS = (723, 223900)
GCS_MOTOR_ITEMS = (454, 223901)
# Verbal texts that mean an intubated patient; the verbal component is then 0.
GCS_INTUBATED_TEXT = ((723, "1.0 ET/Trach", 0.0), (223900, "No Response-ETT", 0.0))
# Defaults for missing components: eyes, verbal, motor.
GCS_DEFAULTS = (4.0, 5.0, 6.0)
# Look-back for the previous assessment, strictly less than this many hours.
GCS_PREVIOUS_HOURS = 6

# Blood-gas items read from the laboratory table.
BLOOD_GAS_ITEMS = tuple(range(50800, 50829)) + (51545,)
SPECIMEN_ITEM = 50800
INTUBATED_ITEM = 50812
# Numeric blood-gas measures: valid above 0 unless stated; hematocrit only <= 100; pO2 only <= 800.
BLOOD_GAS = (
    Measure("aado2", (ItemRule((50801,), 0, None),)),
    Measure("baseexcess", (ItemRule((50802,), 0, None),)),
    Measure("bicarbonate", (ItemRule((50803,), 0, None),)),
    Measure("totalco2", (ItemRule((50804,), 0, None),)),
    Measure("carboxyhemoglobin", (ItemRule((50805,), 0, None),)),
    Measure("chloride", (ItemRule((50806,), 0, None),)),
    Measure("calcium", (ItemRule((50808,), 0, None),)),
    Measure("glucose", (ItemRule((50809,), 0, None),)),
    Measure("hematocrit", (ItemRule((50810,), None, 100, high_closed=True),)),
    Measure("hemoglobin", (ItemRule((50811,), 0, None),)),
    Measure("lactate", (ItemRule((50813,), 0, None),)),
    Measure("methemoglobin", (ItemRule((50814,), 0, None),)),
    Measure("o2flow", (ItemRule((50815,), 0, 70, high_closed=True),)),
    Measure("fio2", (ItemRule((50816,), 0, 100, high_closed=True),)),
    Measure("so2", (ItemRule((50817,), 0, 100, high_closed=True),)),
    Measure("pco2", (ItemRule((50818,), 0, None),)),
    Measure("peep", (ItemRule((50819,), 0, None),)),
    Measure("ph", (ItemRule((50820,), 0, None),)),
    Measure("po2", (ItemRule((50821,), None, 800, high_closed=True),)),
    Measure("potassium", (ItemRule((50822,), 0, None),)),
    Measure("requiredo2", (ItemRule((50823,), 0, None),)),
    Measure("sodium", (ItemRule((50824,), 0, None),)),
    Measure("temperature", (ItemRule((50825,), 0, None),)),
    Measure("tidalvolume", (ItemRule((50826,), 0, None),)),
    Measure("ventilationrate", (ItemRule((50827,), 0, None),)),
    Measure("ventilator", (ItemRule((50828,), 0, None),)),
)

# Charted pulse oximetry, valid in (0, 100].
CHART_SPO2 = Measure("spo2", (ItemRule((646, 220277), 0, 100, high_closed=True),))
SPO2_LOOKBACK_HOURS = 2

# Charted inspired oxygen: rows must be in (0, 100) first; each item's values become percent.
CHART_FIO2_ITEMS = (190, 3420, 3422, 223835)
CHART_FIO2 = Measure("fio2_chartevents", (
    ItemRule((190,), 0.20, 1, high_closed=True, multiply=100.0),
    ItemRule((3420, 3422)),
    ItemRule((223835,), 0.21, 1, low_closed=True, high_closed=True, multiply=100.0),
    ItemRule((223835,), 21, 100, low_closed=True, high_closed=True),
), agg="max")
FIO2_LOOKBACK_HOURS = 4

# Arterial-specimen logistic model: intercept, pO2 coefficient, and per input
# (column, coefficient, fallback mean, fallback offset) used when the input is missing.
ARTERIAL_INTERCEPT = -0.02544
ARTERIAL_PO2_COEF = 0.04598
ARTERIAL_TERMS = (
    ("spo2", -0.15356, 97.49420, 0.13429),
    ("fio2_chartevents", 0.00621, 51.49550, -0.24958),
    ("hemoglobin", 0.10559, 10.32307, 0.05954),
    ("so2", 0.13251, 93.66539, -0.23172),
    ("pco2", -0.01511, 42.08866, -0.01630),
    ("fio2", 0.01480, 63.97836, -0.31142),
    ("aado2", -0.00200, 442.21186, -0.01328),
    ("bicarbonate", -0.03220, 22.96894, -0.06535),
    ("totalco2", 0.05384, 24.72632, -0.01405),
    ("lactate", 0.08202, 3.06436, 0.06038),
    ("ph", 0.10956, 7.36233, -0.00617),
    ("o2flow", 0.00848, 7.59362, -0.35803),
)
# A sample counts as arterial when labelled so or when its probability exceeds this.
ARTERIAL_THRESHOLD = 0.75

# Hourly panel: measures taken from one source, and measures merged by source priority.
PANEL_VITALS = ("heartrate", "sysbp", "diabp", "meanbp", "resprate")
PANEL_GCS = ("gcs", "gcseyes", "gcsverbal", "gcsmotor", "endotrachflag")
PANEL_GAS_COPIES = ("po2", "pco2", "pao2fio2ratio", "ph", "baseexcess", "totalco2",
                    "carboxyhemoglobin", "methemoglobin")
PANEL_LAB_ONLY = ("aniongap", "albumin", "bands", "bilirubin", "bun", "creatinine", "inr",
                  "platelet", "ptt", "wbc")
# Output column: ordered (source, column) candidates, first non-NULL wins.
PANEL_PRIORITY = {
    "bicarbonate": (("lab", "bicarbonate"), ("gas", "bicarbonate")),
    "chloride": (("lab", "chloride"), ("gas", "chloride")),
    "hematocrit": (("lab", "hematocrit"), ("gas", "hematocrit")),
    "hemoglobin": (("lab", "hemoglobin"), ("gas", "hemoglobin")),
    "lactate": (("lab", "lactate"), ("gas", "lactate")),
    "potassium": (("lab", "potassium"), ("gas", "potassium")),
    "sodium": (("lab", "sodium"), ("gas", "sodium")),
    "glucose": (("lab", "glucose"), ("gas", "glucose"), ("vit", "glucose")),
    "spo2": (("gas", "so2"), ("vit", "spo2")),
    "tempc": (("gas", "temperature"), ("vit", "tempc")),
}

# Stay features: measure groups summarized by mean, max and min over the horizon (panel column, name).
FEATURE_GROUPS = (
    (("heartrate", "heartrate"), ("sysbp", "sysbp"), ("diabp", "diabp"), ("meanbp", "meanbp"),
     ("resprate", "resprate")),
    (("bg_baseexcess", "baseexcess"), ("bg_carboxyhemoglobin", "carboxyhemoglobin"),
     ("bg_methemoglobin", "methemoglobin"), ("bg_po2", "po2"), ("bg_pco2", "pco2"), ("bg_ph", "ph"),
     ("bg_pao2fio2ratio", "pao2fio2ratio"), ("bg_totalco2", "totalco2"), ("calcium", "calcium"),
     ("spo2", "spo2"), ("tempc", "tempc")),
    (("aniongap", "aniongap"), ("albumin", "albumin"), ("bands", "bands"), ("bicarbonate", "bicarbonate"),
     ("bilirubin", "bilirubin"), ("creatinine", "creatinine"), ("chloride", "chloride"),
     ("glucose", "glucose"), ("hematocrit", "hematocrit"), ("hemoglobin", "hemoglobin"),
     ("lactate", "lactate"), ("platelet", "platelet"), ("potassium", "potassium"), ("ptt", "ptt"),
     ("inr", "inr"), ("sodium", "sodium"), ("bun", "bun"), ("wbc", "wbc")),
    (("gcs", "gcs"), ("gcseyes", "gcseyes"), ("gcsverbal", "gcsverbal"), ("gcsmotor", "gcsmotor"),
     ("endotrachflag", "endotrachflag")),
)
FEATURE_HORIZONS = (6, 12, 24)
FEATURE_OUTCOMES = ("expire_flag", "hospital_expire_flag", "deathtime_hours", "hosp_deathtime_hours")
FEATURE_STATIC = ("age", "gender", "ethnicity", "admission_type", "icustay_num")
CATEGORICAL_INPUTS = ("gender", "ethnicity", "admission_type")

# Death-time classes: under a day, a day to under a week, a week or more (hours).
DEATH_CLASS_CUTOFFS = (24, 168)

# Sequence models: the vitals read per hour, and the hours read.
SEQUENCE_SIGNALS = ("heartrate", "sysbp", "diabp", "meanbp", "resprate", "spo2")
SEQUENCE_HOURS = tuple(range(0, 7))


def feature_summaries() -> list[tuple[str, str, str]]:
    """(output name, function, panel column) for every measure summary, then urine."""
    out = []
    for group in FEATURE_GROUPS:
        for fn, suffix in (("avg", "mean"), ("max", "max"), ("min", "min")):
            out.extend((f"{name}_{suffix}", fn, col) for col, name in group)
    out.append(("urineoutput", "sum", "urineoutput"))
    return out


def numeric_inputs() -> list[str]:
    """Numeric model inputs of a stay feature table: age, stay number and the 118 summaries."""
    return ["age", "icustay_num"] + [name for name, _, _ in feature_summaries()]
