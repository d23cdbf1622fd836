"""DuckDB SQL equivalents of the ``quality`` plans."""

from wearwatch.plans.common_sql import (
    BOTH_PRESETS,
    BY_MACHINE,
    READINGS,
    expand_template,
)

READINGS_VALIDATION = f"""
WITH facts AS (
    SELECT *, {expand_template("({c} IS NULL)::INT", joiner=" + ")} AS missing,
           max(ts) OVER ({BY_MACHINE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM ({READINGS})),
delivered AS (SELECT equipment_id, count(*) AS n_rows FROM readings GROUP BY ALL)
SELECT equipment_id, n_rows, count(*) AS n_readings,
       count(*) FILTER (NOT {BOTH_PRESETS}) AS no_preset,
       count(*) FILTER (missing = 6) AS no_sensors,
       count(*) FILTER (missing BETWEEN 1 AND 5) AS some_sensors,
       count(*) FILTER (fail IS NULL) AS no_fail,
       count(*) FILTER (ts IS NULL) AS no_ts,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (ts < latest) AS n_clock_back,
       count(*) FILTER ({BOTH_PRESETS} AND missing < 6) AS n_valid
FROM facts JOIN delivered USING (equipment_id) GROUP BY ALL"""

SEQUENCE_GAPS = f"""
SELECT equipment_id, seq AS after_seq, lead(seq) OVER w AS before_seq,
       lead(seq) OVER w - seq - 1 AS n_missing,
       (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS gap_seconds,
       coalesce(NOT fail AND lead(fail) OVER w, false) AS hides_onset
FROM ({READINGS}) WINDOW w AS ({BY_MACHINE}) QUALIFY n_missing > 0"""

STUCK_SENSORS = f"""
WITH cells AS (
    SELECT equipment_id, seq, unnest([{expand_template("'{c}'")}]) AS sensor,
           unnest([{expand_template("{c}")}]) AS sensor_value
    FROM ({READINGS}))
SELECT equipment_id, sensor, sensor_value, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY equipment_id, sensor ORDER BY seq)
                - row_number() OVER (PARTITION BY equipment_id, sensor, sensor_value ORDER BY seq)
                AS island
      FROM cells)
WHERE sensor_value IS NOT NULL
GROUP BY equipment_id, sensor, sensor_value, island HAVING count(*) >= 4"""
