"""The state of each series at each tick of a timeline.

Each row is exploded into the ticks it covers, which avoids a range join with the ticks. Series are
partitioned into time blocks, and rows near the end of a block are replicated into the next, so no
window partition holds more than one block of one series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from changescore.functions.times import MICROS
from changescore.metrics.series import SERIES_ID, VALID_READING, deduplicate_samples
from changescore.metrics.timeline import Timeline, each_tick

# Minimum block length as a multiple of the time a row covers. Bounds the share of replicated rows.
_LOOKBACKS_PER_BLOCK = 12


def compute_tick_states(
    points: DataFrame, timeline: Timeline, horizon_s: int = 0
) -> DataFrame:
    """Compute each series' state at every tick within the horizon of one of its rows.

    The horizon is the longer of the lookback and `horizon_s`. `value` is the latest sample within
    the lookback, or null if there is none or a stale marker follows it. `age_s` is the age of the
    latest sample regardless of stale markers; beyond the horizon it may be null.
    """
    clock = timeline.clock
    horizon_s = max(horizon_s, clock.lookback_s)
    bucketed_df = points.selectExpr(
        *SERIES_ID,
        "unix_micros(sample_ts) AS micros",
        f"{VALID_READING} AS reading",
        f"{clock.tick_sql('unix_micros(sample_ts)')} AS slot",
    )
    slots = bucketed_df.groupBy(*SERIES_ID, "slot").agg(
        expr("max(struct(micros, reading)) AS newest"),
        expr("max(micros) FILTER (WHERE reading IS NOT NULL) AS sampled"),
    )
    slots = slots.selectExpr(
        "* EXCEPT (newest)",
        "newest.*",
        f"{clock.tick_sql('newest.micros', horizon_s)} AS expiry",
    )
    blocks = _TickBlocks(timeline, horizon_s)
    window = Window.partitionBy(*SERIES_ID, "block").orderBy("slot")
    spans = blocks.spread(slots).withColumns(
        {
            "next_slot": lead("slot").over(window),
            "sampled": F.max("sampled").over(window),
        }
    )
    ticks = blocks.each_tick(
        spans,
        "slot",
        "least(next_slot, expiry) - 1",
        *SERIES_ID,
        "micros",
        "reading",
        "sampled",
    )
    tick_micros = f"tick * {clock.step_s * MICROS}"
    return ticks.selectExpr(
        *SERIES_ID,
        "tick",
        f"if({tick_micros} - micros < {clock.lookback_s * MICROS}, reading, NULL) AS value",
        f"({tick_micros} - sampled) / {MICROS} AS age_s",
    )


def compute_tick_values(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each series' `value` at every tick where it is not null."""
    return (
        compute_tick_states(points, timeline).where("value IS NOT NULL").drop("age_s")
    )


def compute_sliding_counts(
    points: DataFrame, timeline: Timeline, window_s: int
) -> DataFrame:
    """Count `samples` and `changes` per series and tick over the trailing `window_s` seconds.

    Empty windows are omitted. A change is a sample that differs from the previous one, with both
    inside the window. Each sample emits one event on entering the window and one on leaving it.
    The counts are running sums of these events, so the cost is independent of the window length.
    """
    clock = timeline.clock
    samples = deduplicate_samples(points).selectExpr(
        "*",
        f"{clock.tick_sql('unix_micros(sample_ts)')} AS slot",
        f"{clock.tick_sql('unix_micros(sample_ts)', window_s)} AS expiry",
    )
    blocks = _TickBlocks(timeline, window_s)
    block_window = Window.partitionBy(*SERIES_ID, "block")
    lag_lead_df = blocks.spread(samples).withColumns(
        {
            "earlier": lag("reading").over(block_window.orderBy("sample_ts")),
            "later": lead("reading").over(block_window.orderBy("sample_ts")),
        }
    )
    events = lag_lead_df.selectExpr(
        *SERIES_ID,
        "block",
        """stack(2, slot, 1, if(reading != earlier, 1, 0), expiry, -1, if(reading != later, -1, 0))
           AS (since, samples, changes)""",
    )
    event_window = block_window.orderBy("since")
    spans = events.withColumns(
        {
            "samples": F.sum("samples").over(event_window),
            "changes": F.sum("changes").over(event_window),
            "until": lead("since").over(event_window),
        }
    ).where("samples > 0")
    counts = blocks.each_tick(
        spans, "since", "until - 1", *SERIES_ID, "samples", "changes"
    )
    return timeline.keep_ticks(counts) if window_s > clock.lookback_s else counts


class _TickBlocks:
    """Fixed-size tick ranges that can be processed independently."""

    def __init__(self, timeline: Timeline, horizon_s: int) -> None:
        self._timeline = timeline
        self._bits = (
            _LOOKBACKS_PER_BLOCK * horizon_s // timeline.clock.step_s
        ).bit_length()

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row into every `block` that overlaps its ticks from `slot` to `expiry`."""
        blocks = f"sequence(shiftright(slot, {self._bits}), shiftright(expiry, {self._bits}))"
        return df.selectExpr("*", f"explode({blocks}) AS block")

    def each_tick(
        self, df: DataFrame, first: str, last: str, *keep_cols: str
    ) -> DataFrame:
        """Apply `each_tick` with the range clamped to the row's block and the timeline bounds."""
        return each_tick(
            df,
            f"greatest({first}, shiftleft(block, {self._bits}), {self._timeline.first})",
            f"least({last}, shiftleft(block + 1, {self._bits}) - 1, {self._timeline.last})",
            *keep_cols,
        )
