"""Evaluation timestamps (ticks) for time series."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from changescore.functions.times import MICROS
from changescore.metrics.series import SeriesSet
from changescore.operators.bounded import broadcast_if_small
from changescore.workspace import materialize


@dataclass(frozen=True)
class Clock:
    """Evaluation schedule: one tick every `step_s` seconds, samples valid for `lookback_s` seconds.

    Ticks are represented as the number of steps since the Unix epoch.
    """

    step_s: int = 30
    lookback_s: int = 300

    def __post_init__(self) -> None:
        if self.step_s <= 0 or self.lookback_s <= 0:
            raise ValueError("step and lookback must be positive")

    def tick_sql(self, micros: str, offset_s: int = 0) -> str:
        """Build SQL for the first tick at or after `micros` plus `offset_s` seconds."""
        step = self.step_s * MICROS
        time_sql = f"({micros} + {offset_s * MICROS})"
        return f"(({time_sql} + pmod(-{time_sql}, {step})) div {step})"

    def time_of(self, tick: str) -> Column:
        """Convert a SQL expression for a tick number to a timestamp column."""
        return expr(f"timestamp_seconds({tick} * {self.step_s})")

    def beats(self, samples: DataFrame) -> DataFrame:
        """Return heartbeats: per tick (`slot`), the latest row time (`micros`) since the prior tick.

        These are sufficient to determine when monitoring was up.
        """
        slot = expr(self.tick_sql("unix_micros(sample_ts)")).alias("slot")
        return samples.groupBy(slot).agg(expr("unix_micros(max(sample_ts)) AS micros"))

    def span(self, heartbeats: DataFrame) -> tuple[int, int] | None:
        """Return the first and last tick in the heartbeats' time range, or None for empty input."""
        first_tick, max_micros = heartbeats.agg(F.min("slot"), F.max("micros")).first()
        return (
            None
            if first_tick is None
            else (first_tick, max_micros // (self.step_s * MICROS))
        )


DEFAULT_CLOCK = Clock()


@dataclass(frozen=True)
class Timeline:
    """The ticks from `first` to `last` at which monitoring was up.

    Monitoring counts as up if `beats` has a heartbeat within the lookback. Longer outages have no
    ticks, so a monitoring gap is not mistaken for the absence of every series.
    """

    clock: Clock
    series: SeriesSet
    beats: DataFrame
    first: int
    last: int

    @classmethod
    def of(cls, samples: DataFrame, clock: Clock = DEFAULT_CLOCK) -> "Timeline":
        """Build the timeline for a full table of samples, up to its latest row."""
        heartbeats = materialize(clock.beats(samples), "beats")
        return cls(
            clock,
            SeriesSet.of(samples),
            heartbeats,
            *(clock.span(heartbeats) or (0, -1)),
        )

    @cached_property
    def ticks(self) -> DataFrame:
        """One row per `tick`."""
        expiry = self.clock.tick_sql("micros", self.clock.lookback_s)
        first = f"greatest(slot, {self.first})"
        last = f"least({expiry} - 1, {self.last})"
        return each_tick(self.beats, first, last).distinct()

    def keep_ticks(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `tick` is in the timeline."""
        ticks = broadcast_if_small(self.ticks, self.last - self.first + 1)
        return df.join(ticks, "tick", "semi")


def each_tick(df: DataFrame, first: str, last: str, *keep_cols: str) -> DataFrame:
    """Explode to one row of `keep_cols` per `tick` between two SQL expressions, inclusive."""
    return df.selectExpr(
        *keep_cols, f"{first} AS _first", f"{last} AS _last"
    ).selectExpr(
        *keep_cols,
        "explode(if(_first <= _last, sequence(_first, _last), NULL)) AS tick",
    )
