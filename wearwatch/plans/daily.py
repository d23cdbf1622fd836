"""Incremental daily scoring of incoming readings."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.columns import CYCLE_KEY, LOAD_COLUMN, MACHINE_KEY, PRESETS
from wearwatch.functions.literals import quote_identifiers, day, date_array
from wearwatch.learning.model import FailureModel
from wearwatch.learning.store import load_model
from wearwatch.operators.frames import (
    aggregate,
    with_columns,
    distinct_days,
    select_columns,
)
from wearwatch.operators.joins import MIN_SALTS, lookup
from wearwatch.operators.series import (
    MODEL_LOOKBACK,
    surroundings,
    compute_series_features,
    with_load,
    with_rolling_load,
    without_nan,
)
from wearwatch.operators.slices import Slices
from wearwatch.sources.arrivals import new_arrivals
from wearwatch.sources.folders import output_folder
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import CYCLE_FIELDS, read_table, small_table
from wearwatch.sources.tails import TailStore
from wearwatch.sources.upserts import UpsertTable

_PREDICTIONS_SCHEMA = (
    f"{CYCLE_FIELDS}, run_date date, first_prob_pos double, prob_pos double, pred int"
)
_RUN_DATES_SCHEMA = "run_date date, is_begun boolean, is_due boolean"


def daily_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
    model: str | None = None,
) -> DataFrame:
    """Score readings received from ``first_date`` to ``last_date``; return all stored predictions.

    Windows include rows from earlier days and from the history. ``first_prob_pos`` is a reading's
    score as of its ``run_date``, the day it arrived. If a preceding reading arrives late, the
    reading is rescored and ``prob_pos`` and ``pred`` are updated.

    A date is pending from the time rows affecting it arrive until it is scored, so the job resumes
    after an interruption and completes partially processed dates. A range is backfilled in one
    batch, with the same result as running its dates one by one. ``model`` is as in ``load_model``.
    """
    out_dir = output_folder(spark, out_dir, "daily_scoring")
    table = UpsertTable(
        spark,
        f"{out_dir}/daily_predictions",
        _PREDICTIONS_SCHEMA,
        CYCLE_KEY,
        ["run_date"],
    )
    run_dates_table = UpsertTable(
        spark, f"{out_dir}/run_dates", _RUN_DATES_SCHEMA, ["run_date"]
    )
    scorer = load_model(spark, model or data_dir)
    with (
        _open_incremental_log(spark, data_dir, "readings", out_dir, scorer) as history,
        _open_incremental_log(spark, data_dir, "new_readings", out_dir, scorer) as feed,
    ):
        date_statuses = run_dates_table.read().collect()
        started_dates = {row.run_date for row in date_statuses if row.is_begun}
        pending_dates = {row.run_date for row in date_statuses if row.is_due}
        pending_dates.update(distinct_days(feed.landed, "run_date"))
        if started_dates:
            pending_dates.update(_find_invalidated_dates(history, feed))

        if target_dates := {d for d in pending_dates if first_date <= d <= last_date}:
            _score_dates(target_dates, started_dates, history, feed, scorer, table)
        if pending_dates:
            status_updates = [
                (d, d in started_dates | target_dates, d not in target_dates)
                for d in pending_dates
            ]
            run_dates_table.write(
                small_table(spark, status_updates, _RUN_DATES_SCHEMA).coalesce(1)
            )
    return table.read()


class _IncrementalLog(NamedTuple):
    """A log's full ``rows``, the rows new since the last run (``landed``) and its stored ``tails``."""

    rows: DataFrame
    landed: DataFrame
    tails: TailStore

    def near(self, news: DataFrame) -> DataFrame:
        """Return a superset of the rows around ``news``, avoiding scans of old files if possible."""
        recent, older = self.tails.near(news, lambda: self.rows)
        rows = self.landed.unionByName(recent)
        return (
            rows
            if older is None
            else rows.unionByName(select_columns(older, rows.columns))
        )


@contextmanager
def _open_incremental_log(
    spark: SparkSession, data_dir: str, name: str, out_dir: str, model: FailureModel
) -> Iterator[_IncrementalLog]:
    def prepare_inputs(log: DataFrame) -> DataFrame:
        dated = with_columns(
            log, run_date="DATE(NULL)" if name == "readings" else "DATE(received_at)"
        )
        columns = [*CYCLE_KEY, *PRESETS, *model.sensors, "run_date"]
        return select_columns(without_nan(dated, model.sensors), columns)

    with new_arrivals(spark, data_dir, name, out_dir) as new_rows:
        rows = prepare_inputs(read_table(spark, data_dir, name))
        tails = TailStore(spark, f"{out_dir}/tails_of_{name}", rows.schema.toDDL())
        yield _IncrementalLog(
            rows, rows.limit(0) if new_rows is None else prepare_inputs(new_rows), tails
        )
        if new_rows is not None:
            tails.add(prepare_inputs(new_rows))


def _find_invalidated_dates(
    history: _IncrementalLog, feed: _IncrementalLog
) -> list[date]:
    """Return the run dates of feed rows that follow a new history row or one the feed replaces."""
    replaced = history.near(feed.landed).join(feed.landed, list(CYCLE_KEY), "left_semi")
    earliest_changes = staged(
        aggregate(
            history.landed.unionByName(replaced), MACHINE_KEY, first_seq="min(seq)"
        )
    )
    if earliest_changes.isEmpty():
        return []
    return distinct_days(
        lookup(feed.rows, earliest_changes, MACHINE_KEY).filter("seq > first_seq"),
        "run_date",
    )


def _score_dates(
    target_dates: set[date],
    started_dates: set[date],
    history: _IncrementalLog,
    feed: _IncrementalLog,
    model: FailureModel,
    table: UpsertTable,
) -> None:
    # A late-arriving reading affects the initial scores of its own date and all later dates.
    dates_to_score = sorted(
        d for d in target_dates | started_dates if d >= min(target_dates)
    )
    start_date = day(
        min(*target_dates, max(started_dates or target_dates) + timedelta(days=1))
    )
    context_rows = _get_context_rows(
        history, feed, feed.rows.filter(f"run_date >= {start_date}")
    )
    context_rows = context_rows.filter(
        f"run_date IS NULL OR run_date <= {day(dates_to_score[-1])}"
    )
    scored = staged(_score_with_arrival_dates(staged(context_rows), model))

    invalidated = scored.filter(
        f"run_date < {day(min(target_dates))} AND latest_predecessor >= {start_date}"
    )
    date_filter = col("run_date").isin(distinct_days(invalidated, "run_date"))
    stored = table.every_version().filter(date_filter).drop("prob_pos", "pred")
    rescored = aggregate(
        invalidated.join(stored, [*CYCLE_KEY, "run_date"]),
        [*CYCLE_KEY, "run_date", "prob_pos", "pred"],
        first_prob_pos="max_by(first_prob_pos, table_version)",
    )
    upserts = _score_point_in_time(scored, model, dates_to_score).unionByName(rescored)
    # Rebalance by date to avoid small files. The salt spreads a skewed date across several tasks.
    salted = with_columns(upserts, salt=f"pmod(hash(seq), {MIN_SALTS})")
    table.write(salted.hint("rebalance", "run_date", "salt"))


def _get_context_rows(
    history: _IncrementalLog, feed: _IncrementalLog, news: DataFrame
) -> DataFrame:
    """Return the rows around ``news``, deduplicated by cycle, preferring the feed to the history."""
    candidates = history.near(news).unionByName(feed.near(news))
    context_rows = surroundings(candidates, news, MACHINE_KEY, MODEL_LOOKBACK)
    value_columns = ", ".join(
        quote_identifiers(name for name in news.columns if name not in CYCLE_KEY)
    )
    deduplicated = aggregate(
        context_rows,
        CYCLE_KEY,
        row=f"max_by(struct({value_columns}), run_date IS NOT NULL)",
    )
    return deduplicated.selectExpr(*CYCLE_KEY, "row.*")


def _score_with_arrival_dates(readings: DataFrame, model: FailureModel) -> DataFrame:
    """Score all readings, adding the latest arrival date in each lookback and lookahead window."""
    slices = Slices.plan(readings, MACHINE_KEY)
    rows = slices.spread(
        with_load(readings, model.sensors), MODEL_LOOKBACK, MODEL_LOOKBACK
    )
    lookback_window = slices.over(
        f"ROWS BETWEEN {MODEL_LOOKBACK} PRECEDING AND 1 PRECEDING"
    )
    lookahead_window = slices.over(
        f"ROWS BETWEEN CURRENT ROW AND {MODEL_LOOKBACK} FOLLOWING"
    )
    rows = with_columns(
        with_rolling_load(rows, slices),
        latest_predecessor=f"max(run_date) {lookback_window}",
        needed_until=f"max(run_date) {lookahead_window}",
    )
    extra_columns = [
        LOAD_COLUMN,
        "latest_predecessor",
        "needed_until",
        "prob_pos",
        "pred",
    ]
    return select_columns(
        model.predict(slices.finish(rows)), [*readings.columns, *extra_columns]
    )


def _score_point_in_time(
    scored: DataFrame, model: FailureModel, run_dates: Sequence[date]
) -> DataFrame:
    """Score the rows of each date in ``run_dates`` using only the data available as of that date.

    A row is included in snapshots only from its own arrival until its next three rows have all
    arrived. After that, no new row's window can contain it. Most rows appear in one snapshot.
    """
    is_visible = "d <= needed_until AND coalesce(run_date <= d, true)"
    snapshots = with_columns(
        scored, as_of=f"explode(filter({date_array(run_dates)}, d -> {is_visible}))"
    )
    snapshots = snapshots.withColumnsRenamed(
        {"prob_pos": "final_prob_pos", "pred": "final_pred"}
    )
    features = compute_series_features(snapshots, [*MACHINE_KEY, "as_of"]).filter(
        "run_date = as_of"
    )
    return model.predict(features).selectExpr(
        *CYCLE_KEY,
        "run_date",
        "prob_pos AS first_prob_pos",
        "final_prob_pos AS prob_pos",
        "final_pred AS pred",
    )
