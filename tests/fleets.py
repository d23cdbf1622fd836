"""Builders for small synthetic fleet datasets used in tests."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wearwatch.columns import FLEET_SENSORS
from wearwatch.plans.common_sql import RIG_SENSORS
from wearwatch.sources.tables import SCHEMAS

START = datetime(2024, 2, 1)
LIVE_START = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
_SCHEMAS = SCHEMAS | {
    "rig_log": (
        "seq bigint, preset_1 double, preset_2 int, valve_steps int, inlet_temp double, "
        "outlet_temp double, oil_pressure float, shaft_load double, axial_shake float, "
        "radial_shake float, spare_probe double, service_flag boolean, fail int, remark string"
    ),
    "saved_models": (
        "model_version bigint, saved_at timestamp_ntz, classes array<int>, "
        "thresholds array<double>, median_sum double, means array<double>, scales array<double>, "
        "coefs array<double>, intercept double"
    ),
    "saved_medians": "model_version bigint, preset_1 int, preset_2 int, median_sum double",
}


def make_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    fields = (field.split() for field in _SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((col, _ARROW_TYPES[dtype]) for col, dtype in fields)
    )


def append_rows(data_dir: Path, name: str, rows: Iterable[dict] | pa.Table) -> str:
    """Append one Parquet part file to the named table and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def make_reading(machine_id: int, seq: int, level: float = 1.0, **overrides) -> dict:
    """Build an on-time, healthy reading in mode (1, 1) with every sensor set to ``level``."""
    ts = START + timedelta(minutes=seq)
    metadata = {"equipment_id": machine_id, "seq": seq, "ts": ts, "received_at": ts}
    defaults = {"preset_1": 1, "preset_2": 1, "fail": False}
    return metadata | defaults | dict.fromkeys(FLEET_SENSORS, level) | overrides


def write_saved_models(data_dir: Path) -> str:
    """Write three binary model versions (one constant) and a newer single-class version."""
    base_model = {
        "saved_at": START,
        "classes": [0, 1],
        "thresholds": [12.0, 12.5, 11.0, 12.0, 13.0, 12.0],
        "median_sum": 57.5,
        "means": [58.0, 57.0, 1.0, 13.0, 8.0, 1.0, 0.5],
        "scales": [14.0, 12.0, 1.5, 3.0, 7.0, 14.0, 14.0],
        "coefs": [0.3, 0.6, 0.7, 0.2, 0.1, 0.5, 0.3],
        "intercept": -1.5,
    }
    versions = {
        2: {"coefs": [0.0] * 7},
        3: {"intercept": -0.5},
        5: {},
        8: {"classes": [0]},
    }
    models = [
        base_model | overrides | {"model_version": v}
        for v, overrides in versions.items()
    ]
    append_rows(data_dir, "saved_models", models)
    medians = [
        {
            "model_version": v,
            "preset_1": a,
            "preset_2": b,
            "median_sum": 55.0 + v + a - b,
        }
        for v in versions
        for a in (1, 2)
        for b in (1, 2, 3)
        if (v + a + b) % 5
    ]
    return append_rows(data_dir, "saved_medians", medians)


def write_empty_fleet(data_dir: Path) -> str:
    """Write a dataset in which every table is empty except for the saved models."""
    for name in (*SCHEMAS, "rig_log"):
        append_rows(data_dir, name, [])
    return write_saved_models(data_dir)


def make_edge_case_readings() -> dict[str, list[dict]]:
    """Build sets of readings, each with one data quality issue that affects every row."""
    readings = [
        make_reading(1, seq, level=8.0 + seq % 7, fail=seq % 5 == 0)
        for seq in range(150)
    ]
    return {
        "none": [],
        "repeated": readings + readings,
        "unlabelled": [row | {"fail": None} for row in readings],
        "modeless": [row | {"preset_1": None} for row in readings],
        "blank": [row | dict.fromkeys(FLEET_SENSORS) for row in readings],
    }


def write_dirty_fleet(data_dir: Path) -> str:
    """Write a fleet with frequent data quality issues of every kind, skewed towards one machine.

    That machine's cycle numbers start negative and have gaps of billions. Its failure runs, healthy
    runs and a stuck sensor last long enough to span several slices. The live data spans the start
    of daylight saving time.
    """
    rng = random.Random(7)
    history, live = [], []
    for machine_id, n_history, n_live in [
        (1, 900, 400),
        (2, 1, 0),
        (3, 2, 1),
        (4, 0, 30),
        (-5, 60, 2),
    ] + [
        (machine_id, rng.randint(5, 60), rng.randint(0, 30))
        for machine_id in range(6, 18)
    ]:
        cycles = _generate_cycles(rng, n_history + n_live)
        history += _add_timestamps(rng, machine_id, cycles[:n_history], START, days=30)
        # Resend the last two historical cycles on the live feed with different values.
        resent = [
            row | {"s1": 9.75}
            for row in cycles[max(n_history - 2, 0) : n_history]
            if n_live
        ]
        live += _add_timestamps(
            rng, machine_id, resent + cycles[n_history:], LIVE_START, days=8
        )
    for row in history[300:420]:
        row["s3"] = 11.0
    history += [make_reading(20, seq, level=0.1, fail=seq == 2) for seq in range(6)]
    history += [make_reading(21, seq, level=math.nan, fail=None) for seq in range(3)]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 50)
        return rng.sample(rows, len(rows))

    append_rows(data_dir, "readings", with_duplicates(history))
    append_rows(data_dir, "new_readings", with_duplicates(live) + live[40:41] * 300)
    reports = [
        row
        | {
            "report_id": report_id,
            "reported_at": LIVE_START + timedelta(days=rng.randint(0, 2)),
        }
        | ({"fail": rng.choice([True, False, None])} if rng.random() < 0.1 else {})
        | ({"seq": row["seq"] + 1} if rng.random() < 0.05 else {})
        for report_id, row in enumerate(rng.choices(live, k=2 * len(live)))
    ]
    append_rows(data_dir, "fail_reports", with_duplicates(reports))
    # Withdraw a run of consecutive readings longer than any window, and add random corrections.
    corrections = [
        row | {"withdrawn": True} for row in history[100:112] + history[900:901]
    ] + [
        row
        | rng.choice(
            [{}, _generate_values(rng, True), {"fail": None}, {"equipment_id": 99}]
        )
        | {
            "seq": row["seq"] + rng.choice([0, 0, 1, -1]),
            "withdrawn": rng.random() < 0.3,
        }
        for row in rng.choices(history[::9], k=120)
    ]
    metadata = (
        {
            "correction_id": i,
            "issued_at": LIVE_START + timedelta(days=rng.randint(0, 1)),
        }
        for i in range(len(corrections))
    )
    append_rows(
        data_dir,
        "corrections",
        with_duplicates([a | b for a, b in zip(corrections, metadata, strict=True)]),
    )
    sites = ["north", "North", "north ", None, "unknown"]
    kinds = ["pump", "fan", "Fan", None]
    machines = [
        {
            "equipment_id": machine_id,
            "site": rng.choice(sites),
            "kind": rng.choice(kinds),
        }
        for machine_id in [*range(1, 15), 30]
    ]
    append_rows(data_dir, "machines", machines)
    append_rows(data_dir, "score_log", with_duplicates(_generate_scores(rng)))
    rig_rows = [
        row
        | dict(
            zip(
                RIG_SENSORS,
                [row[sensor] for sensor in FLEET_SENSORS] + [None],
                strict=True,
            )
        )
        | {
            "preset_1": row["preset_1"] or math.nan,
            "service_flag": True,
            "valve_steps": 99,
        }
        | {"fail": None if row["fail"] is None else int(row["fail"])}
        for row in _generate_cycles(rng, 500)
    ]
    append_rows(data_dir, "rig_log", rng.sample(rig_rows, len(rig_rows)))
    return write_saved_models(data_dir)


def _generate_cycles(rng: random.Random, n_rows: int) -> list[dict]:
    rows = []
    seq = -50
    is_failing = True
    remaining_in_run = 0
    for _ in range(n_rows):
        seq += rng.choices([1, 3, 5_000_000_000], [90, 9, 1])[0]
        if remaining_in_run == 0:
            is_failing = not is_failing
            remaining_in_run = rng.choice(
                [1, 1, 2, 3, 4, 70] if is_failing else [1, 4, 8, 15, 25, 150]
            )
        remaining_in_run -= 1
        is_elevated = (is_failing or remaining_in_run < 2) != (rng.random() < 0.15)
        fail = None if rng.random() < 0.02 else is_failing
        rows.append({"seq": seq, "fail": fail, "remark": rng.choice([None, " é\n"])})
        rows[-1] |= _generate_values(rng, is_elevated)
    return rows


def _generate_values(rng: random.Random, is_elevated: bool) -> dict:
    all_missing = rng.random() < 0.03
    values = {
        sensor: (
            rng.choice([None, math.nan])
            if all_missing or rng.random() < 0.05
            else int(8 * rng.gauss(12 if is_elevated else 9, 2)) / 8
        )
        for sensor in FLEET_SENSORS
    }
    presets = {"preset_1": [1, 2, None], "preset_2": [1, rng.choice([2, 3, 9]), None]}
    return values | {
        name: rng.choices(options, [65, 32, 3])[0] for name, options in presets.items()
    }


def _add_timestamps(
    rng: random.Random, machine_id: int, rows: list[dict], start: datetime, days: int
):
    readings = []
    for i, row in enumerate(rows):
        ts = start + timedelta(hours=24 * days * i // len(rows))
        delay = timedelta(hours=rng.choices([0, 24, 24.001, 75], [70, 10, 10, 10])[0])
        event_ts = rng.choices(
            [ts, None, ts - timedelta(days=3, microseconds=1)], [90, 5, 5]
        )[0]
        readings.append(
            row
            | {"equipment_id": machine_id, "ts": event_ts, "received_at": ts + delay}
        )
    return readings


def _generate_scores(rng: random.Random) -> list[dict]:
    scorers = {
        "sharp": (900, lambda y: 1 / (1 + math.exp(-rng.gauss(2 * y - 1, 1)))),
        "Sharp": (120, lambda y: 0.5 + rng.gauss(y, 1) * 1e-12),
        "coarse": (200, lambda y: rng.choice([0.0, 0.5, 1.0, y])),
        "constant": (60, lambda y: 0.25),
        "inverted": (60, lambda y: rng.random() / 2 + (1 - y) / 4),
        "broken": (10, lambda y: rng.choice([None, math.nan, -1.0, 1.5])),
        "only healthy": (20, lambda y: None if y else rng.random()),
        "only failing": (20, lambda y: rng.random() if y else None),
    }
    rows = []
    for scorer, (n_rows, score_fn) in scorers.items():
        for _ in range(n_rows):
            y = int(rng.random() < 0.3)
            rows.append(
                {
                    "score_id": len(rows),
                    "scorer": scorer,
                    "equipment_id": rng.choice([1, 1, 1, 6, 7, 8, 77, None]),
                    "scored_at": LIVE_START + timedelta(hours=rng.randint(-200, 200)),
                    "prob_pos": score_fn(y),
                    "true_class": rng.choices([y, None, -1], [94, 3, 3])[0],
                }
            )
    return rows
