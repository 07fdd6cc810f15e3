"""Streaming jobs for monitoring data. Late samples are always applied at their event time."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from changescore.functions.labels import label_pairs, label_text
from changescore.functions.times import HOUR_S, period_index, period_start
from changescore.metrics.alerts import (
    STATE_KEY,
    compute_alert_states,
    find_affected_alerts,
    build_digests,
    format_alert_states,
)
from changescore.metrics.ingest import ingest, unusable_readings
from changescore.metrics.naming import NamingRule
from changescore.metrics.reports import WINDOW_S, rollup
from changescore.metrics.rules import RuleSet
from changescore.metrics.series import (
    SERIES_ID,
    VALID_READING,
    SeriesSet,
    with_series_id,
)
from changescore.metrics.targets import SCRAPE_JOBS, ScrapeJob
from changescore.metrics.timeline import DEFAULT_CLOCK, Clock, Timeline
from changescore.operators.bounded import lookup
from changescore.sinks.quarantine import Quarantine
from changescore.sinks.state import UpsertTable, StateTable
from changescore.streaming.job import StreamJob
from changescore.workspace import cached, materialize

_SAMPLE_COLUMNS = ("metric", "label_map", "reading")
_SORTED_PERIOD_S = 600
_READING_COLUMNS = (
    "target_id",
    "read_ts",
    "is_bean",
    "raw_name",
    "label_map",
    "reading",
)


class LatestSamplesJob(StreamJob):
    """Tracks the latest sample of each series and whether a stale marker follows it.

    The state store holds one small row per series, regardless of how long the stream runs.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.latest = UpsertTable(spark, f"{folder}/latest", ["metric", "label_text"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        sample_sql = f"if({VALID_READING} IS NULL, NULL, struct(sample_ts, reading))"
        series = with_series_id(
            stream.withColumn("pairs", label_pairs()), "metric", "pairs"
        )
        states = series.groupBy(*SERIES_ID).agg(
            expr("any_value(metric) AS metric"),
            expr("map_from_entries(any_value(pairs)) AS label_map"),
            expr(f"max({sample_sql}) AS newest"),
            expr("max(sample_ts) AS last_heard"),
        )
        return states.where("newest IS NOT NULL").select(
            "metric",
            label_text().alias("label_text"),
            "newest.*",
            expr("last_heard > newest.sample_ts AS has_ended"),
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        if self.latest.has(tag):
            # The state store commits a batch only if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        self.latest.upsert(batch_df, tag)


class RollupJob(StreamJob):
    """Maintains aggregates per series and window.

    A duplicate with a higher reading supersedes the earlier sample, so aggregates are not
    additive. Samples are stored, and each batch recomputes the windows it affects.
    """

    _WINDOW = (*SERIES_ID, "window_start")

    def __init__(
        self, spark: SparkSession, folder: str, window_s: int = WINDOW_S
    ) -> None:
        super().__init__(spark, folder)
        self.window_s = window_s
        self.figures = UpsertTable(
            spark, f"{folder}/rollup", ["metric", "label_text", "window_start"]
        )
        self._samples = StateTable(spark, f"{folder}/samples")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(f"{VALID_READING} IS NOT NULL").select(
            "sample_ts", *_SAMPLE_COLUMNS
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        series = SeriesSet.of(batch_df)
        window_start = period_start("sample_ts", self.window_s)
        points = self._samples.append(
            series.points.withColumn("window_start", window_start), tag
        )
        if self._samples.batch_count() > 1:
            affected_windows = points.select(*self._WINDOW).distinct()
            points = lookup(
                self._samples.read(), affected_windows, self._WINDOW, "window_start"
            )
        aggregates = series.named(rollup(points, self.window_s), "metric", "label_text")
        self.figures.upsert(aggregates, tag)


class _SampleArchive:
    """Stores sample history as a narrow points table, with series labels once per hour of input."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        sort_cols = [period_index("sample_ts", _SORTED_PERIOD_S), SERIES_ID[0]]
        self._points = StateTable(spark, f"{folder}/points", order=sort_cols)
        self._names = StateTable(spark, f"{folder}/names")

    def append(self, samples: DataFrame, tag: str) -> DataFrame:
        """Store a batch of samples and return its points."""
        series = SeriesSet.of(samples)
        points = self._points.append(series.points, tag)
        hour = lit(points.agg(F.max(period_index("sample_ts", HOUR_S))).first()[0] or 0)
        names = series.names.select(
            *SERIES_ID, "metric", "label_map", hour.alias("hour")
        )
        if self._names.exists():
            existing_names = self._names.read().where(col("hour") == hour)
            names = names.join(existing_names, list(SERIES_ID), "anti")
        self._names.append(names, tag)
        return points

    def after(self, epoch_s: int) -> SeriesSet:
        """Return the points after `epoch_s` and a superset of their series names."""
        points = self._points.read().where(f"sample_ts > timestamp_seconds({epoch_s})")
        null_bounds = dict.fromkeys(("lowest", "highest"), expr("double(NULL)"))
        names = (
            self._names.read()
            .where(f"hour >= {epoch_s // HOUR_S}")
            .withColumns(null_bounds)
        )
        needs_dedup = self._names.batch_count() > 1
        return SeriesSet(
            points, names.dropDuplicates(list(SERIES_ID)) if needs_dedup else names
        )


class AlertJob(StreamJob):
    """Maintains alert states over a stream of samples.

    Each batch evaluates all rules at the new ticks. It reads the stored samples within their
    lookback and carries over alerts that were pending or firing at the preceding tick. Late rows
    trigger only a partial recomputation: previously evaluated ticks are corrected for the alerts
    and label sets that depend on the late series, using only the samples for those alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        clock: Clock = DEFAULT_CLOCK,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.clock = clock
        self.transitions = UpsertTable(
            spark, f"{folder}/transitions", ["eval_ts", "alert", "label_text"]
        )
        self._samples = _SampleArchive(spark, f"{folder}/samples")
        self._states = UpsertTable(spark, f"{folder}/states", STATE_KEY)
        self._beats = StateTable(spark, f"{folder}/beats", _get_latest_heartbeats)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Null out samples that no rule references, keeping their timestamps as heartbeats."""
        is_referenced = self.rules.reads_metric()
        columns = (
            when(is_referenced, col(name)).alias(name) for name in _SAMPLE_COLUMNS
        )
        return stream.select("sample_ts", *columns)

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        if self._beats.has(tag):
            return
        points = self._samples.append(batch_df, tag)
        new_beats = beats = materialize(self.clock.beats(points), "beats")
        batch_span = self.clock.span(new_beats)
        stored_span = (
            self.clock.span(self._beats.read()) if self._beats.exists() else None
        )
        first, last = batch_span or (0, -1)
        if batch_span and stored_span:
            beats = self._beats.read().union(new_beats)
            late_start = first
            last_evaluated = stored_span[1]
            first = self._first_new_tick(new_beats, late_start, last_evaluated)
            last = max(last, last_evaluated)
            if late_start < first:
                self._correct(
                    self._timeline(beats, late_start, first - 1), points, f"{tag}.late"
                )
        if first <= last or not self._beats.exists():
            self._evaluate(self._timeline(beats, first, last), tag)
        self._beats.append(new_beats, tag)

    def report(self, states: DataFrame, replace_where: Column, tag: str) -> None:
        """Write the outputs for the new states, replacing the rows that match `replace_where`."""
        transitions = format_alert_states(
            states.where("is_news"), self.rules, self.clock
        )
        self.transitions.upsert(transitions, tag, replacing=replace_where)

    def _first_new_tick(
        self, new_beats: DataFrame, first: int, last_evaluated: int
    ) -> int:
        """Return the tick after `last_evaluated`, or the first outage tick filled by late rows."""
        if first > last_evaluated:
            return last_evaluated + 1
        timeline = self._timeline(new_beats, first, last_evaluated)
        new_ticks = timeline.ticks.subtract(
            replace(timeline, beats=self._beats.read()).ticks
        )
        return new_ticks.selectExpr(
            f"coalesce(min(tick), {last_evaluated + 1})"
        ).first()[0]

    def _correct(self, timeline: Timeline, points: DataFrame, tag: str) -> None:
        late_df = points.where(
            self.rules.reads_metric() & (col("sample_ts") <= self._time(timeline.last))
        )
        if late_df.isEmpty():
            return
        affected_df = materialize(
            find_affected_alerts(timeline, self.rules, late_df), "late-alerts"
        )
        if affected_df.isEmpty():
            return
        series = SeriesSet(
            lookup(timeline.series.points, affected_df, SERIES_ID, SERIES_ID[0]),
            timeline.series.names.join(affected_df, list(SERIES_ID), "semi"),
        )
        self._evaluate(
            replace(timeline, series=series), tag, affected_df.select("alert", "labels")
        )

    def _evaluate(
        self, timeline: Timeline, tag: str, alert_keys: DataFrame | None = None
    ) -> None:
        """Recompute and replace the states at the timeline's ticks, limited to `alert_keys` if set."""
        previous_states = None
        if self._states.exists():
            previous_states = self._states.read().where(
                col("tick") == timeline.first - 1
            )
        states = compute_alert_states(timeline, self.rules, previous_states)
        in_tick_range = col("tick").between(timeline.first, timeline.last)
        if alert_keys is None:
            states = self._states.upsert(states, tag, in_tick_range)
        else:
            updates = states.join(alert_keys, alert_keys.columns, "semi").select(
                states.columns
            )
            self._states.upsert(updates, tag, in_tick_range, among=alert_keys)
            states = self._states.read().where(in_tick_range)
        replace_where = col("eval_ts").between(
            self._time(timeline.first), self._time(timeline.last)
        )
        self.report(states, replace_where, tag)

    def _timeline(self, beats: DataFrame, first: int, last: int) -> Timeline:
        max_lookback_s = max(self.clock.lookback_s, self.rules.longest_window_s)
        series = self._samples.after(first * self.clock.step_s - max_lookback_s)
        return Timeline(self.clock, series, beats, first, last)

    def _time(self, tick: int) -> Column:
        return self.clock.time_of(f"{tick}L")


class MonitorJob(AlertJob):
    """An end-to-end monitoring job that turns raw readings into samples, alert states and digests.

    Digests are written to the outbox and sent separately. Build the input stream with `inputs`.
    Each batch reloads `targets` and quarantines unusable readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSet,
        targets: Callable[[], DataFrame],
        naming_rules: Sequence[NamingRule],
        jobs: Sequence[ScrapeJob] = SCRAPE_JOBS,
        clock: Clock = DEFAULT_CLOCK,
    ) -> None:
        super().__init__(spark, folder, rules, clock)
        self.targets = targets
        self.naming_rules = naming_rules
        self.jobs = jobs
        self.outbox = UpsertTable(spark, f"{folder}/outbox", ["eval_ts"])
        self.unusable = Quarantine(spark, f"{folder}/unusable")

    @staticmethod
    def inputs(readings: DataFrame, samples: DataFrame) -> DataFrame:
        """Union raw readings and samples already named upstream into one stream."""
        return readings.unionByName(samples, allowMissingColumns=True)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        with cached(
            batch_df.where("read_ts IS NOT NULL").select(*_READING_COLUMNS)
        ) as readings:
            targets = self.targets()
            self.unusable.append(
                unusable_readings(readings, targets, self.naming_rules), tag
            )
            scraped_df = ingest(readings, targets, self.jobs, self.naming_rules)
            scraped_df = materialize(
                scraped_df.select("sample_ts", *_SAMPLE_COLUMNS), "scraped"
            )
        named_df = batch_df.where("sample_ts IS NOT NULL").select(scraped_df.columns)
        super().write_batch(scraped_df.union(named_df), tag)

    def report(self, states: DataFrame, replace_where: Column, tag: str) -> None:
        super().report(states, replace_where, tag)
        self.outbox.upsert(
            build_digests(states, self.rules, self.clock), tag, replacing=replace_where
        )


def _get_latest_heartbeats(beats: DataFrame) -> DataFrame:
    return beats.groupBy("slot").agg(F.max("micros").alias("micros"))
