"""Tests for linking, ordering, validating and serializing tool calls, using synthetic chats."""

import json
from collections import defaultdict
from graphlib import TopologicalSorter
from random import Random

import pytest

from changescore.llm.json_schemas import violations_sql
from changescore.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from tests.llm.corpora import table

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_LOG_SCHEMA = f"{MESSAGE_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", 1.0, None]},
        "note": {"type": ["string", "null"]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "type": "object",
                "required": ["at"],
                "additionalProperties": {"type": "number"},
            },
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"forecast": FORECAST_SCHEMA, "any": {}}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_turn(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_events(spark, rows):
    """Return the ordered (kind, id, *problems) event tuples for each conversation."""
    conversations = defaultdict(list)
    for row in sorted(
        link_tool_calls(table(spark, rows, TOOL_LOG_SCHEMA), TOOL_SCHEMAS).collect()
    ):
        assert row.position == len(conversations[row.conv_id])
        conversations[row.conv_id].append(
            (row.kind, json.loads(row.json).get("id"), *row.problems)
        )
    return conversations


def test_serializes_transcript_as_canonical_json(spark):
    arguments = '{ "stops": [{"z": 1.50, "at": 2}],\n "city": "Zo\\u00eb" }'
    rows = [
        make_tool_turn(1, 0, "a", 'said "hi"\n'),
        (1, 1, "user", "Weather?", None, None),
        *[
            make_assistant_turn(
                1, 2, make_tool_call("a", name="forecast", arguments=arguments)
            )
        ]
        * 2,
    ]
    (transcript,) = build_transcripts(
        link_tool_calls(table(spark, rows, TOOL_LOG_SCHEMA), TOOL_SCHEMAS)
    ).collect()
    assert transcript[:5] == (1, 0, 4, 1, [])
    assert transcript.json == (
        '[{"content":"Weather?","role":"user","type":"message"},'
        '{"content":null,"role":"assistant","type":"message"},'
        '{"arguments":{"city":"Zoë","stops":[{"at":2,"z":1.5}]},'
        '"depends_on":[],"id":"a","name":"forecast","type":"tool_call"},'
        '{"content":"said \\"hi\\"\\n","id":"a","name":"forecast","type":"tool_result"}]'
    )


def test_orders_calls_by_topological_level(spark):
    random, rows, expected = Random(0), [], {}
    for conv_id in range(30):
        ids = [f"c{index}" for index in range(random.randint(1, 12))]
        dependencies = {
            call_id: random.sample(ids[:index], min(index, random.randint(0, 3)))
            for index, call_id in enumerate(ids)
        }
        random.shuffle(ids)
        rows += [
            make_assistant_turn(
                conv_id,
                5,
                *(make_tool_call(call_id, *dependencies[call_id]) for call_id in ids),
            )
        ]
        rows += [
            make_tool_turn(conv_id, random.randrange(10), call_id) for call_id in ids
        ]
        expected[conv_id] = [("message", None)]
        sorter = TopologicalSorter(dependencies)
        sorter.prepare()
        while ready_ids := sorted(sorter.get_ready(), key=ids.index):
            expected[conv_id] += [
                (kind, call_id)
                for kind in ("tool_call", "tool_result")
                for call_id in ready_ids
            ]
            sorter.done(*ready_ids)
    assert collect_linked_events(spark, rows) == expected


def test_reports_validation_errors_without_dropping_events(spark):
    rows = [
        make_assistant_turn(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "later"),
            make_tool_call("d", "nowhere"),
        ),
        *(make_tool_turn(1, 1, call_id) for call_id in ("a", "b", "c", "d", "later")),
        make_assistant_turn(1, 2, make_tool_call("later", "c")),
        make_assistant_turn(
            2,
            0,
            make_tool_call("a", name="nope"),
            make_tool_call("a"),
            make_tool_call("b", arguments="{oops"),
            None,
        ),
        make_tool_turn(2, 1, "a"),
        make_tool_turn(2, 2, "a"),
        make_tool_turn(2, 3, "c"),
        make_tool_turn(2, 4, None),
        make_assistant_turn(3, 0, ("a", "forecast", None, None)),
    ]
    assert collect_linked_events(spark, rows) == {
        1: [
            ("message", None),
            *(("tool_call", call_id, "unmet_dependency") for call_id in "cd"),
            *(("tool_result", call_id) for call_id in "cd"),
            *(("tool_call", call_id, "circular_dependency") for call_id in "ab"),
            *(("tool_result", call_id) for call_id in "ab"),
            ("message", None),
            ("tool_call", "later"),
            ("tool_result", "later"),
        ],
        2: [
            ("message", None),
            ("tool_call", "a", "unknown_tool"),
            ("tool_call", "a", "repeated_id"),
            ("tool_call", "b", "unanswered", "invalid_json"),
            ("tool_call", None, "missing_id", "unanswered", "unknown_tool"),
            ("tool_result", "a"),
            ("tool_result", "a", "repeated_result"),
            ("tool_result", "c", "no_such_call"),
            ("tool_result", None, "no_such_call"),
        ],
        3: [("message", None), ("tool_call", "a", "unanswered", "$.city: required")],
    }


def test_validates_json_schema_at_every_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 1, "note": null, "stops": [{"at": 1e2}]}': [],
        '{"city": "Oslo", "unit": null}': [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"City": "Oslo"}': ["$.city: required", "$.*: not allowed"],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "x", "days": 8}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: exclusiveMaximum",
        ],
        '{"city": "Oslo", "days": 0.5, "unit": "1"}': [
            "$.days: type",
            "$.days: minimum",
            "$.unit: enum",
        ],
        '{"city": "Oslo", "stops": [{}, 1, {"at": true}]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
            "$.stops[]: type",
            "$.stops[].*: type",
        ],
    }
    texts_df = table(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.selectExpr(
                "text", violations_sql("parse_json(text)", FORECAST_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations_sql("value", {"items": {"oneOf": []}})


def test_orders_and_splits_large_conversation_with_edge_case_rows(spark, tiny_chunks):
    rows = [(1, turn // 2, "user", str(turn)) for turn in range(248)]
    rows += [
        (1, None, None, None),
        (1, -1, "system", "long " * 200_000),
        (None, 0, "user", "lost"),
        (2, 0, "user", ""),
    ]
    parts = sorted(
        build_transcripts(
            link_tool_calls(table(spark, rows, MESSAGE_SCHEMA), {}), part_events=100
        ).collect()
    )
    assert [row[:3] for row in parts] == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 1),
    ]
    first, *middle, last = [
        event["content"] for row in parts[:3] for event in json.loads(row.json)
    ]
    assert (len(first), last) == (1_000_000, None)
    assert [int(text) // 2 for text in middle] == [turn // 2 for turn in range(248)]


def test_empty_input_returns_no_rows(spark):
    assert collect_linked_events(spark, []) == {}
