"""Match each event to the first response that follows it in both position and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    sequence,
    unix_micros,
    when,
)

from changescore.functions.times import MICROS, period_index

# A response belongs to one bucket of each width 1, 2, 4, ... For each width, an event probes the
# first and last bucket fully inside its rank range [low, high); together they cover that range.
_TIME_BUCKETS_SQL = """
    explode(CASE
        WHEN is_answer THEN array(shiftright(low, level))
        WHEN -shiftright(-low, level) < shiftright(high, level)
        THEN array_distinct(array(-shiftright(-low, level), shiftright(high, level) - 1))
    END) AS cell
"""


def find_first_responses(
    df: DataFrame, keys: Sequence[str], position_col: str, time_col: str, within_s: int
) -> DataFrame:
    """For each event, find the lowest later position of a response within `within_s` seconds.

    `df` contains events and responses, distinguished by `is_answer`. A response matches an event
    with the same keys if it occurs 0 to `within_s` seconds later, inclusive. Returns the keys, the
    event's position and the response's position as `answer`. Unmatched events are dropped.

    Position order and time order may differ, so no single sort finds the response, and a range
    join would pair all events of a hot key with all its responses. Instead, responses near an
    event are ranked by time, and its rank range is looked up in O(log n) buckets.
    A window partition holds at most two periods of one key.
    """
    partition_keys = [*keys, "period"]
    period = period_index(time_col, within_s)
    periods_df = df.select(
        *keys,
        position_col,
        "is_answer",
        unix_micros(time_col).alias("micros"),
        explode(sequence(period - col("is_answer").cast("int"), period)).alias(
            "period"
        ),
    )
    time_window = Window.partitionBy(*partition_keys).orderBy("micros")
    response_count = count_if("is_answer")
    frame_ends = {
        "low": -1,
        "high": within_s * MICROS,
        "answers": Window.unboundedFollowing,
    }
    ranked_df = periods_df.withColumns(
        {
            name: response_count.over(
                time_window.rangeBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )
    buckets_df = ranked_df.selectExpr(
        "*", "explode(sequence(0, length(bin(answers)) - 1)) AS level"
    ).selectExpr("*", _TIME_BUCKETS_SQL)
    later_window = (
        Window.partitionBy(*partition_keys, "level", "cell")
        .orderBy(desc(position_col), "is_answer")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "answer",
            F.min(when(col("is_answer"), col(position_col))).over(later_window),
        )
        .where("NOT is_answer AND answer IS NOT NULL")
        .groupBy(*keys, position_col)
        .agg(F.min("answer").alias("answer"))
    )
