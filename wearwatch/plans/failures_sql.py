"""DuckDB SQL equivalents of the ``failures`` plans."""

from wearwatch.plans.common_sql import (
    BOTH_PRESETS,
    BY_MACHINE,
    READINGS,
    with_label_sql,
)

PRESET_FAILURE_PROFILE = f"""
SELECT preset_1, preset_2, count(*) AS n_readings, count(*) FILTER (fail = 1) AS n_failing,
       count(verge_of_failing) AS n_labelled, avg(verge_of_failing) AS verge_rate,
       median(sum_of_variables) AS median_sum
FROM ({with_label_sql(READINGS)}) WHERE {BOTH_PRESETS} GROUP BY ALL"""

FAILURE_EPISODES = f"""
SELECT equipment_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_readings,
       first(ts ORDER BY seq) AS started_at, first(preset_1 ORDER BY seq) AS preset_1,
       first(preset_2 ORDER BY seq) AS preset_2, max(sum_of_variables) AS peak_sum,
       max(seq) = max(final_seq) AS is_open
FROM (SELECT *, max(seq) OVER (PARTITION BY equipment_id) AS final_seq,
             row_number() OVER ({BY_MACHINE})
             - row_number() OVER (PARTITION BY equipment_id, fail ORDER BY seq) AS island
      FROM ({READINGS}))
WHERE fail GROUP BY equipment_id, island"""

FLEET_RELIABILITY = f"""
WITH logs AS (
    SELECT equipment_id, count(*) AS total, count(*) FILTER (NOT fail) AS healthy,
           count(*) FILTER (fail) AS failing
    FROM ({READINGS}) GROUP BY ALL),
counted AS (SELECT equipment_id, count(*) AS episodes FROM ({FAILURE_EPISODES}) GROUP BY ALL),
fleet AS (
    SELECT coalesce(site, 'unknown') AS site, coalesce(kind, 'unknown') AS kind,
           total, healthy, failing, episodes
    FROM logs LEFT JOIN counted USING (equipment_id) FULL JOIN machines USING (equipment_id))
SELECT site, kind, count(*) AS n_machines, coalesce(sum(total), 0)::BIGINT AS n_readings,
       coalesce(sum(episodes), 0)::BIGINT AS n_episodes, count(episodes) AS n_failed_machines,
       sum(healthy) / sum(episodes) AS readings_between_failures,
       sum(failing) / sum(episodes) AS readings_per_episode
FROM fleet GROUP BY CUBE (site, kind)"""

PRESET_CHANGE_RISK = f"""
WITH pairs AS (
    SELECT preset_1 AS from_preset_1, preset_2 AS from_preset_2, fail,
           lead(preset_1) OVER w AS to_preset_1, lead(preset_2) OVER w AS to_preset_2,
           lead(fail) OVER w AS later_fail
    FROM ({READINGS}) WINDOW w AS ({BY_MACHINE}))
SELECT from_preset_1, from_preset_2, to_preset_1, to_preset_2,
       from_preset_1 != to_preset_1 OR from_preset_2 != to_preset_2 AS is_change,
       count(*) AS n_pairs, count(*) FILTER (later_fail) AS n_onsets,
       avg(later_fail::INT) AS onset_rate
FROM pairs WHERE COLUMNS(*) IS NOT NULL AND NOT fail GROUP BY ALL"""

SURVIVAL_BY_KIND = f"""
WITH spells AS (
    SELECT coalesce(any_value(kind), 'unknown') AS kind, count(*) AS n_readings,
           coalesce(last(following ORDER BY seq), false) AS failed
    FROM (SELECT *, lead(fail) OVER ({BY_MACHINE}) AS following,
                 row_number() OVER ({BY_MACHINE})
                 - row_number() OVER (PARTITION BY equipment_id, fail ORDER BY seq) AS island
          FROM ({READINGS}))
    LEFT JOIN machines USING (equipment_id) WHERE NOT fail GROUP BY equipment_id, island),
steps AS (
    SELECT kind, n_readings, count(*) FILTER (failed) AS n_failed,
           count(*) FILTER (NOT failed) AS n_censored,
           (SELECT count(*) FROM spells b WHERE b.kind = a.kind AND b.n_readings >= a.n_readings)
               AS n_at_risk
    FROM spells a GROUP BY kind, n_readings)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY kind ORDER BY n_readings) AS survival
FROM steps"""
