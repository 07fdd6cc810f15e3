"""Operators for skewed keys match pure Python reference implementations on the same rows."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr, shiftright

from changescore.operators import bounded, ordered
from changescore.operators.chains import resolve_chains
from changescore.operators.followers import find_first_responses
from changescore.operators.picking import first_per_key, last_per_key, top_n_per_key
from changescore.operators.search import get_first_page
from changescore.session import default_settings
from tests.builders import timestamp_at, make_df
from tests.compare import get_physical_plan, collect_tuples

SCHEMA = "key string, position bigint, amount bigint"


@pytest.fixture(scope="module")
def rows():
    """Return sorted rows with uneven positions and some null amounts. About half share one key."""
    rng = Random(1)
    return sorted(
        (rng.choice("aaaaabcdef"), i**3, rng.choice([None, *range(-3, 9)]))
        for i in range(-50, 250)
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("cutting", ["none", "fixed", "sampled", "ranges"])
def test_scan_matches_sequential_reference_per_group(spark, rows, tiny_chunks, cutting):
    df = make_df(spark, rows, SCHEMA)
    amount = col("amount")
    measures = {
        "prior": ordered.lag_struct("amount"),
        "next": ordered.lead_struct("amount"),
        "total": ordered.sum_before(amount),
        "peak": ordered.max_before(amount),
        "low": ordered.min_after(amount),
    }
    if cutting == "ranges":
        scanned_df = ordered.range_partitioned_scan(
            df, ["key"], ["position"], **measures
        )
    else:
        chunk_col = {
            "none": None,
            "fixed": shiftright("position", 16),
            "sampled": ordered.build_balanced_chunks(df, ["key"], "position"),
        }[cutting]
        scanned_df = ordered.ordered_scan(
            df, ["key"], ["position"], chunk_col, **measures
        )

    expected = []
    for group in group_by_key(rows):
        amounts = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group, 1):
            preceding = [value for value in amounts[:i] if value is not None]
            following = [value for value in amounts[i + 1 :] if value is not None]
            extremes = max(preceding, default=None), min(following, default=None)
            expected.append(
                (*row, amounts[i - 1], amounts[i + 1], sum(preceding), *extremes)
            )
    output_cols = [
        *df.columns,
        expr("prior.amount AS prior"),
        expr("next.amount AS next"),
    ]
    assert (
        collect_tuples(scanned_df.select(*output_cols, "total", "peak", "low"))
        == expected
    )


def test_sampled_chunks_split_hot_key_evenly(spark, rows, tiny_chunks):
    df = make_df(spark, rows, SCHEMA)
    chunk_counts_df = df.groupBy(
        "key", ordered.build_balanced_chunks(df, ["key"], "position")
    ).count()
    assert max(collect_tuples(chunk_counts_df, "count")) <= (20,)


def test_first_and_last_row_per_key(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    groups = group_by_key(rows)
    assert collect_tuples(first_per_key(df, ["key"], ["position"])) == [
        group[0] for group in groups
    ]
    assert collect_tuples(last_per_key(df, ["key"], ["position"])) == [
        group[-1] for group in groups
    ]


@pytest.mark.parametrize("spark_cuts_up_to", ["1000", "2"])
def test_top_rows_per_key(spark, rows, spark_cuts_up_to):
    conf = {"spark.sql.optimizer.windowGroupLimitThreshold": spark_cuts_up_to}
    with default_settings(spark, conf):
        top_rows = collect_tuples(
            top_n_per_key(
                make_df(spark, rows, SCHEMA), ["key"], ["position"], 3, "rank"
            )
        )
    assert top_rows == [
        (*row, rank)
        for group in group_by_key(rows)
        for rank, row in enumerate(group[:3], 1)
    ]


def test_first_page_caps_total_hits_only_above_limit(spark):
    hit_counts = {"few": 1, "exact": 5, "many": 6}
    hits_df = make_df(
        spark,
        [(key, i, 0) for key, count in hit_counts.items() for i in range(count)],
        SCHEMA,
    )
    page_df = get_first_page(
        hits_df, "key", [desc("position")], page_size=1, total_cap=5
    )
    assert collect_tuples(page_df, "key", "position", "total_hits", "relation") == [
        ("exact", 4, 5, "eq"),
        ("few", 0, 1, "eq"),
        ("many", 5, 5, "gte"),
    ]


def test_long_and_merging_chains_resolve_to_terminal_nodes(spark):
    successors = {node: node + 1 for node in range(70)} | {
        70: None,
        100: 35,
        101: 35,
        200: None,
    }
    edges = [(node, successor, f"end {node}") for node, successor in successors.items()]

    def get_path(node):
        return [] if node is None else [node, *get_path(successors[node])]

    resolved_df = resolve_chains(
        make_df(spark, edges, "node int, successor int, tail string")
    )
    assert collect_tuples(resolved_df, "node", "hops", "tail") == [
        (node, len(get_path(node)), f"end {get_path(node)[-1]}") for node in successors
    ]


def test_first_responses_match_brute_force_search(spark):
    rng = Random(2)
    rows = [
        (rng.choice("aab"), position, rng.randrange(-40, 40), rng.random() < 0.4)
        for position in range(300)
    ]
    expected = []
    for key, position, seconds, _ in (row for row in rows if not row[3]):
        later_responses = (
            row for row in rows[position + 1 :] if row[3] and row[0] == key
        )
        if matching_positions := [
            row[1] for row in later_responses if 0 <= row[2] - seconds <= 10
        ]:
            expected.append((key, position, min(matching_positions)))
    timestamped_rows = [
        (key, position, timestamp_at(seconds), is_answer)
        for key, position, seconds, is_answer in rows
    ]
    df = make_df(
        spark,
        timestamped_rows,
        "key string, position bigint, time timestamp, is_answer boolean",
    )
    assert collect_tuples(
        find_first_responses(df, ["key"], "position", "time", 10)
    ) == sorted(expected)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_broadcasts_only_within_row_limit(
    spark, rows, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", limit)
    stored_df = make_df(spark, rows, SCHEMA)
    keys_df = make_df(spark, [*rows[5:7], ("z", 0, 0)], SCHEMA)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = bounded.lookup(stored_df, keys_df, ["key", "position"], "position")
        assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
        assert collect_tuples(matched_df) == rows[5:7]


def test_collect_settings_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="more than"):
        bounded.collect_settings(spark.range(bounded.MAX_SETTINGS_ROWS + 1), "rules")
