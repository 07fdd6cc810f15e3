"""JSON, CSV and change records are parsed strictly. The malformed inputs are synthetic."""

import csv
import io

from changescore.changes.envelope import (
    parse_change_events,
    parse_records,
    with_payload,
    with_typed_rows,
)
from changescore.functions.labels import constant_label_key, label_key, label_text
from changescore.functions.rows import text_sql
from changescore.functions.times import period_start, utc_day, format_utc
from changescore.operators.projection import with_json_object
from changescore.schemas import CUSTOMERS
from changescore.session import default_settings
from changescore.sources.text_files import read_lines
from tests.builders import make_df, payload, make_record, to_json
from tests.compare import collect_tuples


def make_records_df(spark, values):
    return make_df(
        spark, [make_record(*args) for args in enumerate(values)], "change_records"
    )


def collect_in_offset_order(parsed_df, *columns):
    return [row[1:] for row in collect_tuples(parsed_df, "record_offset", *columns)]


def test_json_parser_accepts_only_single_complete_object(spark):
    valid_inputs = [
        '{"a":1}',
        ' {"a" : 1}\n',
        '{"a":"wrong type"}',
        "{}",
        '{"b":{"c":[1,{}]}}',
    ]
    invalid_inputs = [
        *(
            "",
            "null",
            "7",
            '"{}"',
            "[]",
            '[{"a":1}]',
            '{"a":1',
            '{"a":1}}',
            '{"a":1} x',
        ),
        *(
            '{"a":1}{"a":1}',
            '{"a":1},{"a":1}',
            "{'a':1}",
            '{"a":1,}',
            '{"b":NaN}',
            '{"b":[1,]}',
        ),
        *('{"b":01}', '{"b":"\\x"}', '{"b":"line\nbreak"}', '{"a":tru,"b":1}'),
        *(
            '{"a":1},{"_end_of_parsed_text":true}',
            '{},{"_end_of_parsed_text":true}]} x',
        ),
    ]
    input_df = make_df(
        spark, [(text,) for text in valid_inputs + invalid_inputs], "text string"
    )
    parsed_df = with_json_object(input_df, "parsed", "text", "a int")
    assert collect_tuples(parsed_df.where("parsed IS NOT NULL"), "text") == sorted(
        zip(valid_inputs)
    )


def test_invalid_records_report_first_validation_error(spark):
    valid_payload = payload("c", 1, after={"customerid": "k"})
    cases = [
        (valid_payload, None),
        ({"payload": valid_payload}, None),
        (valid_payload | {"ts_ms": "soon", "before": 7}, None),
        (
            valid_payload
            | {"source": valid_payload["source"] | {"txId": {}, "table": []}},
            None,
        ),
        (to_json(valid_payload)[:-1], "not_json"),
        (valid_payload | {"payload": None}, "no_payload"),
        ({"payload": [valid_payload]}, "no_payload"),
        ({"op": "C"}, "bad_op"),
        (valid_payload | {"source": "crm", "after": None}, "no_position"),
        (valid_payload | {"source": {"lsn": 1.0, "ts_ms": 1}}, "no_position"),
        (valid_payload | {"source": {"lsn": 1, "ts_ms": "1"}}, "no_position"),
        (valid_payload | {"op": "d"}, "no_key"),
        (valid_payload | {"after": {"customerID": "k"}}, "no_key"),
        (valid_payload | {"after": to_json(valid_payload["after"])}, "no_key"),
    ]
    parsed_df = parse_records(make_records_df(spark, [value for value, _ in cases]))
    assert collect_in_offset_order(parsed_df, "problem") == [
        (reason,) for _, reason in cases
    ]


def test_invalid_utf8_is_rejected_instead_of_replaced(spark):
    valid_record = make_record(0, payload("c", 1, after={"customerid": "?"}))
    corrupt_record = valid_record | {
        "record_value": valid_record["record_value"].replace(b"?", bytes([0xFF]))
    }
    parsed_df = parse_records(
        make_df(spark, [valid_record, corrupt_record], "change_records")
    )
    assert collect_tuples(parsed_df, "problem") == [(None,), ("not_json",)]


def test_row_key_is_extracted_regardless_of_field_order(spark):
    images = [
        {"customerid": 'a","b'},
        {"note": {"customerid": "inner"}, "customerid": "outer"},
        {"gender": None, "customerid": 12},
    ]
    parsed_df = parse_records(
        make_records_df(spark, [payload("r", 1, after=image) for image in images])
    )
    assert collect_in_offset_order(parsed_df, "row_key") == [
        ('a","b',),
        ("outer",),
        ("12",),
    ]


def test_operation_filter_matches_plain_and_unicode_escaped_values(spark):
    delete_json = to_json(payload("d", 1, before={"customerid": "k"}))
    escaped_json = delete_json.replace('"d"', f'"\\u{ord("d"):04x}"')
    records_df = make_records_df(
        spark, [delete_json, escaped_json, payload("c", 2, after={"customerid": "d"})]
    )
    assert collect_in_offset_order(
        parse_change_events(records_df, only=["d"]), "op"
    ) == [("d",), ("d",)]


def test_row_images_are_minified_and_preserve_numeric_literals(spark):
    escapes = "".join(f"\\u{code_unit:04x}" for code_unit in (0xE9, 0xD83D, 0xDE00))
    raw_json = (
        f'{{ "n": [1.50, 1e3, -0, {10**30}], "s": "{escapes} 1.50 \\/ \\\\ \\" \\n" }}'
    )
    expected = f'{{"n":[1.50,1e3,-0,{10**30}],"s":"é😀 1.50 / \\\\ \\" \\n"}}'
    values = [f'{{"before": {raw_json}}}', f'{{"payload":{{"before":{expected}}}}}']
    records_df = make_records_df(spark, values)
    assert (
        collect_in_offset_order(parse_records(records_df), "before")
        == [(expected,)] * 2
    )
    assert (
        collect_in_offset_order(with_payload(records_df), "payload")
        == [(f'{{"before":{expected}}}',)] * 2
    )


def test_integer_cast_truncates_toward_zero_and_nulls_invalid_values(spark):
    cases = {
        **{
            "50.5": 50,
            '"50.5"': 50,
            "-3.75": -3,
            '"007"': 7,
            "1e3": 1000,
            "0.00001": 0,
        },
        **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)},
        **dict.fromkeys(
            ["2147483648", '"1e3"', '"1.0E3"', '" 7"', '"5."', '"+5"', "true", "[1]"]
        ),
    }
    images = [(text, f'{{"tenure":{text}}}') for text in cases]
    typed_df = with_typed_rows(
        make_df(spark, images, "text string, image string"), CUSTOMERS, row="image"
    )
    assert dict(collect_tuples(typed_df, "text", "row.tenure")) == cases


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = ["é" * (i % 7) + "\r" * (i % 2) for i in range(400)]
    (tmp_path / "file.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_tuples(
            read_lines(spark, str(tmp_path)), "line_no", "byte_offset", "line_text"
        )
    byte_lengths = [len(line.encode()) + 1 for line in lines]
    assert actual == [
        (i + 1, sum(byte_lengths[:i]), line) for i, line in enumerate(lines)
    ]


def test_strings_round_trip_through_sql_literals(spark):
    texts = ("", "it's", "\\d+\\", "${spark.app.name}", "\\${x}", "a\nb -- c", "\\%😀")
    literals = (f"{text_sql(text)} AS text_{i}" for i, text in enumerate(texts))
    assert collect_tuples(spark.range(1).selectExpr(*literals)) == [texts]


def test_label_sets_ignore_order_and_null_or_empty_labels(spark):
    label_maps = [
        {"b": "2", "a": "1"},
        {"a": "1", "c": "", "d": None, "b": "2"},
        {"c": None},
        {},
        None,
    ]
    labels_df = make_df(spark, zip(label_maps), "label_map map<string,string>")
    assert collect_tuples(
        labels_df.select(label_text().alias("text"), label_key()).distinct()
    ) == [
        ("", constant_label_key({})),
        ("a=1,b=2", constant_label_key(label_maps[1])),
    ]


def test_days_and_windows_use_utc_for_pre_epoch_timestamps(spark):
    timestamp_df = spark.range(1).selectExpr("timestamp_micros(-1) AS time")
    result_df = timestamp_df.select(
        utc_day("time").cast("string"),
        format_utc(period_start("time", 300), "HH:mm:ss.SSS"),
    )
    assert collect_tuples(result_df) == [("1969-12-31", "23:55:00.000")]
