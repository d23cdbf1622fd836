"""Shared SQL fragments for the DuckDB reference queries that define the jobs' expected results.

The queries use standard window functions and built-in quantiles, and share no code with the jobs.
"""

SENSORS = ("s1", "s2", "s3", "s4", "s5", "s6")
RIG_SENSORS = (
    "inlet_temp",
    "outlet_temp",
    "oil_pressure",
    "shaft_load",
    "axial_shake",
    "radial_shake",
    "spare_probe",
)

# Model features in input order, each mapped to the SQL expression passed to the model.
MODEL_INPUTS = {
    "sum_of_variables": "sum_of_variables",
    "sum_of_variables_ma": "coalesce(sum_of_variables_ma, -1)",
    "n_equip_feats_abv_85_pct": "n_equip_feats_abv_85_pct::DOUBLE",
    "max_value_among_feat": "max_value_among_feat",
    "sum_of_variables_std": "coalesce(sum_of_variables_std, -1)",
    "diff_median_sum_of_variables_preset": "diff_median_sum_of_variables_preset",
    "diff_median_sum_of_variables": "diff_median_sum_of_variables",
}
SERIES_COLUMNS = (
    "verge_of_failing",
    "sum_of_variables",
    "diff_sum_of_variables",
    "diff_acum_sum_of_variables",
    "sum_of_variables_ma",
    "sum_of_variables_std",
)

# Parquet statistics exclude NaN, so DuckDB would wrongly infer from them that isnan() is false.
IS_NOT_NAN = "{c}::VARCHAR NOT LIKE '%nan'"

BY_MACHINE = "PARTITION BY equipment_id ORDER BY seq"
BOTH_PRESETS = "(preset_1 IS NOT NULL AND preset_2 IS NOT NULL)"
CLASSIFICATION_METRICS = """
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1score"""

TWO_CLASS_MODELS = "SELECT * FROM saved_models WHERE classes = [0, 1]"
LATEST_MODEL = f"{TWO_CLASS_MODELS} ORDER BY model_version DESC LIMIT 1"
LATEST_REPORTS = """
    SELECT * FROM fail_reports
    QUALIFY row_number() OVER (
        PARTITION BY equipment_id, seq ORDER BY reported_at DESC, report_id DESC) = 1"""


def expand_template(template: str, names=SENSORS, joiner: str = ", ") -> str:
    """Render the template for each name (``{c}``) and 1-based index (``{i}``), then join."""
    return joiner.join(
        template.format(c=name, i=i) for i, name in enumerate(names, start=1)
    )


def clean_sql(table: str, float_columns=SENSORS) -> str:
    """Return SQL that replaces NaN with null and deduplicates the table."""
    replacements = expand_template(
        "CASE WHEN " + IS_NOT_NAN + " THEN {c}::DOUBLE END AS {c}", float_columns
    )
    return f"SELECT DISTINCT * REPLACE ({replacements}) FROM {table}"


def with_load_sql(query: str, sensors=SENSORS) -> str:
    """Return SQL that adds the sum of each row's sensor values."""
    return f"SELECT *, {expand_template('coalesce({c}, 0)', sensors, ' + ')} AS sum_of_variables FROM ({query})"


def with_label_sql(query: str, window_spec: str = BY_MACHINE) -> str:
    """Return SQL that casts ``fail`` to an integer and adds the label."""
    return f"""
    SELECT * REPLACE (fail::INT AS fail),
           CASE WHEN fail::INT = 1 THEN 1 ELSE lead(fail::INT) OVER ({window_spec}) END
               AS verge_of_failing
    FROM ({query})"""


def with_rolling_sql(query: str, window_spec: str = BY_MACHINE) -> str:
    """Return SQL that adds the rolling features of ``sum_of_variables``."""
    return f"""
    SELECT *,
           CASE WHEN count(diff_sum_of_variables) OVER four >= 2
                THEN sum(diff_sum_of_variables) OVER four END AS diff_acum_sum_of_variables,
           CASE WHEN count(sum_of_variables) OVER four >= 2
                THEN avg(sum_of_variables) OVER four END AS sum_of_variables_ma,
           stddev_samp(sum_of_variables) OVER three AS sum_of_variables_std
    FROM (SELECT *, sum_of_variables - lag(sum_of_variables) OVER ({window_spec})
                        AS diff_sum_of_variables
          FROM ({query}))
    WINDOW four AS ({window_spec} ROWS 3 PRECEDING), three AS ({window_spec} ROWS 2 PRECEDING)"""


def with_group_baselines_sql(query: str, sensors=SENSORS, group: str = "true") -> str:
    """Return SQL that adds per-group thresholds and medians."""
    thresholds = expand_template("quantile_cont({c}, 0.85::DOUBLE) OVER whole", sensors)
    return f"""
    SELECT *, [{thresholds}] AS thresholds,
           median(sum_of_variables) OVER whole AS median_sum_of_variables,
           CASE WHEN {BOTH_PRESETS}
                THEN median(sum_of_variables) OVER (PARTITION BY {group}, preset_1, preset_2)
           END AS median_sum_of_variables_preset
    FROM ({query}) WINDOW whole AS (PARTITION BY {group})"""


def with_saved_baselines_sql(query: str, models_query: str = LATEST_MODEL) -> str:
    """Return SQL that cross joins the rows with each model's saved parameters and baselines."""
    return f"""
    SELECT r.*, m.* EXCLUDE (median_sum, saved_at, classes),
           m.median_sum AS median_sum_of_variables, p.median_sum AS median_sum_of_variables_preset
    FROM ({query}) r JOIN ({models_query}) m ON true
    LEFT JOIN saved_medians p
      ON p.model_version = m.model_version AND p.preset_1 = r.preset_1 AND p.preset_2 = r.preset_2
    """


def with_baseline_features_sql(query: str, sensors=SENSORS) -> str:
    """Return SQL that adds the remaining features to rows that already have baseline columns."""
    flag = "coalesce({c} >= thresholds[{i}], false)"
    return f"""
    SELECT * EXCLUDE (thresholds, median_sum_of_variables, median_sum_of_variables_preset),
           median_sum_of_variables,
           sum_of_variables - median_sum_of_variables AS diff_median_sum_of_variables,
           median_sum_of_variables_preset,
           sum_of_variables - median_sum_of_variables_preset AS diff_median_sum_of_variables_preset,
           list_max([{expand_template("{c}", sensors)}]) AS max_value_among_feat,
           list_stddev_pop([{expand_template("{c}", sensors)}]) AS std_equip_features,
           {expand_template(flag + " AS flag_{c}", sensors)},
           {expand_template(flag + "::INT", sensors, " + ")} AS n_equip_feats_abv_85_pct
    FROM ({query})"""


def predicted(query: str) -> str:
    """Return SQL that adds features and predictions to rows joined with model parameters."""
    terms = expand_template(
        "coefs[{i}] * ({c} - means[{i}]) / scales[{i}]", MODEL_INPUTS.values(), " + "
    )
    return f"""
    SELECT *, 1 / (1 + exp(-margin)) AS prob_pos, (margin > 0)::INT AS pred
    FROM (SELECT *, intercept + {terms} AS margin FROM ({with_baseline_features_sql(query)}))"""


def confusion(label_col: str, pred_col: str) -> str:
    """Return SQL aggregates for the confusion matrix counts tn, fp, fn and tp."""
    cells = (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))
    return ", ".join(
        f"count(*) FILTER ({label_col} = {label} AND {pred_col} = {pred}) AS {name}"
        for name, label, pred in cells
    )


def auc(query: str, keys: str, score_col: str, label_col: str) -> str:
    """Return SQL that computes each group's AUC from the rank sum of its positives."""
    return f"""
    SELECT {keys}, (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2)
                   / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM (SELECT {keys}, {label_col} AS y,
                 rank() OVER (PARTITION BY {keys} ORDER BY {score_col})
                 + (count(*) OVER (PARTITION BY {keys}, {score_col}) - 1) / 2 AS mid_rank
          FROM ({query}) WHERE {score_col} IS NOT NULL AND {label_col} IS NOT NULL)
    GROUP BY {keys}"""


READINGS = with_load_sql(clean_sql("readings"))
NEW_READINGS = with_load_sql(clean_sql("new_readings"))
RIG_LOG = with_load_sql(clean_sql("rig_log", (*RIG_SENSORS, "preset_1")), RIG_SENSORS)
SERIES = with_rolling_sql(with_load_sql(with_label_sql(clean_sql("readings"))))
SCORED_HISTORY = predicted(with_saved_baselines_sql(SERIES))
SCORED_BATCH = predicted(with_saved_baselines_sql(with_rolling_sql(NEW_READINGS)))
