"""Streaming aggregations: overloads by site, overload sessions and daily classifier metrics."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.columns import CYCLE_KEY, LOAD_COLUMN, MACHINE_KEY
from wearwatch.functions.literals import quote_identifiers, double_array
from wearwatch.functions.metrics import METRIC_COLUMNS
from wearwatch.functions.rowwise import count_high
from wearwatch.learning.store import load_model
from wearwatch.operators.diagnostics import confusion_totals, filter_valid_scores
from wearwatch.operators.fleet import with_machine_details
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.series import with_load
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import cached
from wearwatch.sources.tables import read_table
from wearwatch.sources.upserts import UpsertTable
from wearwatch.streaming.feeds import AVAILABLE_NOW, Pace, deduplicate_stream

# A reading is an overload when at least this many sensors are at or above their thresholds.
OVERLOAD_FLAG_THRESHOLD = 3

WINDOW_HOURS = 24
SLIDE_HOURS = 6
SESSION_GAP = "INTERVAL 24 HOURS"

_SITE_WINDOWS_SCHEMA = (
    "site string, window_start timestamp_ntz, n_readings bigint, n_high bigint, "
    "mean_sum double, max_sum double"
)
_OVERLOAD_SESSIONS_SCHEMA = (
    "equipment_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_readings bigint, "
    "max_flags int"
)
_DAILY_METRICS_SCHEMA = (
    "scorer string, day date, tn bigint, fp bigint, fn bigint, tp bigint, "
    "precision double, recall double, f1score double"
)


def stream_flag_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count readings and overloads per site in ``site_windows`` (24-hour window, 6-hour slide)."""
    out_dir = output_folder(spark, out_dir, "stream_flag_windows")
    table = UpsertTable(
        spark, f"{out_dir}/site_windows", _SITE_WINDOWS_SCHEMA, ["site", "window_start"]
    )
    readings_df = deduplicate_stream(
        _stream_flagged_readings(spark, data_dir, pace), CYCLE_KEY
    )
    enriched_df = with_machine_details(
        readings_df, read_table(spark, data_dir, "machines"), "site"
    )
    window_start_expr = (
        f"window(ts, '{WINDOW_HOURS} hours', '{SLIDE_HOURS} hours').start"
    )
    windows_df = aggregate(
        with_columns(enriched_df, window_start=window_start_expr),
        table.keys,
        n_readings="count(*)",
        n_high=f"count_if(n_flags >= {OVERLOAD_FLAG_THRESHOLD})",
        mean_sum=f"avg({LOAD_COLUMN})",
        max_sum=f"max({LOAD_COLUMN})",
    )
    return pace.maintain(table, windows_df, out_dir)


def stream_overload_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each machine's overloads using a 24-hour inactivity gap.

    Sessions, including open ones, are stored in ``overload_sessions``. A late reading can extend
    a session or merge two, in which case the superseded sessions are deleted.
    """
    out_dir = output_folder(spark, out_dir, "stream_overload_sessions")
    table = UpsertTable(
        spark,
        f"{out_dir}/overload_sessions",
        _OVERLOAD_SESSIONS_SCHEMA,
        [*MACHINE_KEY, "first_ts"],
    )

    def upsert_sessions(batch: DataFrame, batch_no: int) -> None:
        # Overloads on the same day always share a session, so pre-aggregate by machine and day.
        daily_intervals_df = aggregate(
            with_columns(batch, day="DATE(ts)", is_new="true"),
            [*MACHINE_KEY, "day", "is_new"],
            first_ts="min(ts)",
            last_ts="max(ts)",
            n_readings="count(*)",
            max_flags="max(n_flags)",
        )
        stored_df = table.read().join(
            daily_intervals_df.select(*MACHINE_KEY), list(MACHINE_KEY), "left_semi"
        )
        intervals_df = daily_intervals_df.drop("day").unionByName(
            with_columns(stored_df, is_new="false")
        )
        with cached(_merge_sessions(intervals_df)) as sessions_df:
            superseded_keys_df = sessions_df.selectExpr(
                *MACHINE_KEY,
                "explode(array_remove(stored_starts, first_ts)) AS first_ts",
            )
            table.write(sessions_df, superseded_keys_df, version=batch_no)

    overloads_df = _stream_flagged_readings(spark, data_dir, pace).filter(
        f"n_flags >= {OVERLOAD_FLAG_THRESHOLD}"
    )
    return pace.maintain(
        table, deduplicate_stream(overloads_df, CYCLE_KEY), out_dir, upsert_sessions
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each classifier's daily confusion matrix counts and metrics in ``daily_metrics``."""
    out_dir = output_folder(spark, out_dir, "stream_daily_metrics")
    table = UpsertTable(
        spark, f"{out_dir}/daily_metrics", _DAILY_METRICS_SCHEMA, ["scorer", "day"]
    )
    scores_df = filter_valid_scores(
        pace.read(spark, data_dir, "score_log"), "DATE(scored_at) AS day"
    )
    totals_df = confusion_totals(
        deduplicate_stream(scores_df, ["score_id"]), table.keys
    )
    return pace.maintain(table, totals_df.selectExpr("*", *METRIC_COLUMNS), out_dir)


def _stream_flagged_readings(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    """Stream timestamped readings with their load and ``n_flags`` based on the saved thresholds."""
    baselines = load_model(spark, data_dir).baselines
    readings_df = with_load(
        pace.read(spark, data_dir, "new_readings"), baselines.sensors
    )
    n_flags_expr = count_high(
        quote_identifiers(baselines.sensors), double_array(baselines.thresholds)
    )
    return readings_df.filter("ts IS NOT NULL").selectExpr(
        *CYCLE_KEY, "ts", LOAD_COLUMN, f"{n_flags_expr} AS n_flags"
    )


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals at most ``SESSION_GAP`` apart and return the sessions containing new data."""
    window_spec = "PARTITION BY equipment_id ORDER BY first_ts, is_new"
    max_prior_end_expr = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    intervals_df = with_columns(
        intervals_df,
        opens=f"coalesce(first_ts > {max_prior_end_expr} + {SESSION_GAP}, true)",
    )
    sessions_df = aggregate(
        with_columns(intervals_df, session_no=f"count_if(opens) OVER ({window_spec})"),
        [*MACHINE_KEY, "session_no"],
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n_readings="sum(n_readings)",
        max_flags="max(max_flags)",
        is_new="bool_or(is_new)",
        stored_starts="collect_list(IF(is_new, NULL, first_ts))",
    )
    return sessions_df.filter("is_new")
