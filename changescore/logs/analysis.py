"""Log analysis: keyword search, volume aggregation and incident summaries."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from changescore.functions.labels import label, label_text, parse_label_key
from changescore.functions.times import period_index, period_start
from changescore.logs.entries import (
    deduplicate_lines,
    parse_valid_entries,
    extract_path_part,
)
from changescore.metrics.timeline import Clock
from changescore.operators.bounded import prefilter_by_keys
from changescore.operators.search import get_first_page
from changescore.workspace import materialize

_WORD_CHARACTER = "[A-Za-z0-9_]"


def search_entries_by_word(lines: DataFrame, word: str) -> DataFrame:
    """Return the newest page of entries whose message contains `word`, ignoring ASCII case."""
    if not re.fullmatch(f"{_WORD_CHARACTER}+", word):
        raise ValueError(
            f"not a word of ASCII letters, digits and underscores: {word!r}"
        )
    # Only parse lines that contain the word or a JSON escape that could encode part of it.
    candidates = lines.where(col("raw_line").rlike(rf"(?i){word}|\\u00[3-7]"))
    word_pattern = f"(?i)(?<!{_WORD_CHARACTER}){word}(?!{_WORD_CHARACTER})"
    columns = ["file_id", "byte_offset", "entry_ts", "host_name", "message"]
    hits = (
        parse_valid_entries(candidates)
        .where(col("message").rlike(word_pattern))
        .select(columns)
    )
    page = get_first_page(
        deduplicate_lines(hits).withColumn("word", lit(word)),
        "word",
        [desc("entry_ts"), "file_id", "byte_offset"],
    )
    return page.select("hit_no", *columns, "total_hits", "relation")


def compute_entry_sizes(lines: DataFrame) -> DataFrame:
    """Return valid entries with each message replaced by its size in bytes."""
    return parse_valid_entries(lines).selectExpr(
        "file_id",
        "byte_offset",
        "file_path",
        "entry_ts",
        "log_stream",
        "octet_length(message) AS message_bytes",
    )


def aggregate_log_volume(entry_sizes: DataFrame, window_s: int = 300) -> DataFrame:
    """Count entries, stderr entries and message bytes per container and window.

    Expects deduplicated output from `compute_entry_sizes`. Rows are pre-aggregated by file so that
    each path is parsed once per window rather than once per line.
    """
    window = period_start("entry_ts", window_s).alias("window_start")
    file_totals = entry_sizes.groupBy("file_path", window).agg(
        count("*").alias("entries"),
        expr("count_if(log_stream = 'stderr') AS stderr_entries"),
        F.sum("message_bytes").alias("message_bytes"),
    )
    container_keys = [
        extract_path_part(name) for name in ("namespace", "pod", "container")
    ]
    totals = [
        F.sum(name).alias(name)
        for name in ("entries", "stderr_entries", "message_bytes")
    ]
    return file_totals.groupBy(*container_keys, "window_start").agg(*totals)


def summarize_incident_logs(
    runs: DataFrame, lines: DataFrame, clock: Clock, lead_s: int = 300
) -> DataFrame:
    """Summarize pod logs for each alert run, from `lead_s` before its start to its last hit.

    `runs` is the output of `get_fired_runs`. A range join would pair every entry of a busy pod with
    each of its runs. Instead, time is bucketed into cells: even cells for ticks and odd cells for
    the intervals between them. Entries are aggregated per cell and equi-joined to each run's cells.
    Only lines from pods with a run are parsed, and only entries in those runs' cells are shuffled.
    """
    lead_ticks, remainder = divmod(lead_s, clock.step_s)
    if remainder:
        raise ValueError("the lead time must be a whole number of ticks")
    run_keys = ["alert", "label_text", "active_since", "pod"]
    cells = (
        runs.withColumn("label_map", parse_label_key("labels"))
        .select(
            "*",
            label_text().alias("label_text"),
            clock.time_of("since").alias("active_since"),
            label("kubernetes_pod_name").alias("pod"),
        )
        .where("pod != ''")
        .selectExpr(
            *run_keys,
            f"explode(sequence(2 * (since - {lead_ticks}), 2 * last_hit)) AS cell",
        )
    )
    cells = materialize(cells, "incident-cells")
    lines = prefilter_by_keys(
        lines.select("*", extract_path_part("pod")), cells.select("pod").distinct()
    )
    cell = period_index("entry_ts", clock.step_s) + expr(
        clock.tick_sql("unix_micros(entry_ts)")
    )
    error_sql = "if(log_stream = 'stderr', struct(entry_ts, file_id, byte_offset, message), NULL)"
    entries = parse_valid_entries(lines).select(
        "file_id",
        "byte_offset",
        "pod",
        cell.alias("cell"),
        expr(f"{error_sql} AS error"),
    )
    cell_stats = (
        deduplicate_lines(prefilter_by_keys(entries, cells.select("cell", "pod")))
        .groupBy("cell", "pod")
        .agg(
            count("*").alias("entries"),
            count("error").alias("errors"),
            F.min("error").alias("error"),
        )
    )
    return (
        cells.join(cell_stats, ["cell", "pod"], "left")
        .groupBy(*run_keys)
        .agg(
            expr("coalesce(sum(entries), 0) AS entries"),
            expr("coalesce(sum(errors), 0) AS stderr_entries"),
            expr("min(error).message AS first_error"),
        )
    )
