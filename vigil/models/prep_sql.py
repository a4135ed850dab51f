"""Reference SQL (DuckDB) for the hour pivot and the sequence tensor over a ``sequence_input`` stage."""

from vigil.plans import specs


def _hour_cells(signal: str, hour: int) -> str:
    return (f"CASE WHEN max(CASE WHEN hr = {hour} THEN 1 END) = 1 THEN "
            f"max(CASE WHEN hr = {hour} THEN coalesce({signal}, (SELECT m_{signal} FROM med)) END) ELSE 0 END")


def _med() -> str:
    parts = ", ".join(f"quantile_cont({s}, 0.5) AS m_{s}" for s in specs.SEQUENCE_SIGNALS)
    return f"med AS (SELECT {parts} FROM sequence_input)"


def pivot_hours_sql() -> str:
    """One row per (signal, stay) with h0..h6."""
    selects = []
    for s in specs.SEQUENCE_SIGNALS:
        cells = ", ".join(f"CAST(coalesce({_hour_cells(s, h)}, 0) AS DOUBLE) AS h{h}" for h in specs.SEQUENCE_HOURS)
        selects.append(f"SELECT '{s}' AS signal, icustay_id, {cells}, "
                       f"CAST(max(hospital_expire_flag) AS INTEGER) AS hospital_expire_flag "
                       f"FROM sequence_input GROUP BY icustay_id")
    return "WITH " + _med() + "\n" + "\nUNION ALL\n".join(selects)


def sequence_tensor_sql() -> str:
    """One row per stay with a list of 7 lists of 6 values."""
    hours = []
    for h in specs.SEQUENCE_HOURS:
        vals = ", ".join(f"CAST(coalesce({_hour_cells(s, h)}, 0) AS DOUBLE)" for s in specs.SEQUENCE_SIGNALS)
        hours.append(f"[{vals}]")
    return ("WITH " + _med() + "\nSELECT icustay_id, [" + ", ".join(hours) + "] AS values, "
            "CAST(max(hospital_expire_flag) AS INTEGER) AS hospital_expire_flag FROM sequence_input GROUP BY icustay_id")
