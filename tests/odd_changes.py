"""Generators for edge-case customer records, CSV files and CDC logs.

All data is synthetic, and invalid values are intentional.
"""

import csv
import io
import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from random import Random

from changescore.schemas import CUSTOMERS, IDENTITIES, SourceTable
from tests.builders import make_customer, payload, make_record, to_json

DAY_S = 86_400
CUSTOMER_KEYS = [
    "HOT",
    "hot",
    "",
    "ключ😀",
    "a,b",
    'q"uote',
    *(f"{n:04d}-AAAAA" for n in range(12)),
]
IDENTITY_KEYS = [1, -2, 2**40, *range(10, 16)]

_COLUMN_VALUES = {
    "gender": ["Male", "Female", "male", "", None, "Ž😀"],
    "tenure": [0, 1, 9, 10, 72, None],
    "internetservice": ["DSL", "Fiber optic", None],
    "contract": ["Month-to-month", "Two year", "Two year ", "", None],
    "paymentmethod": ["Mailed check", 'Cash, "by hand"', "back\\slash"],
    "monthlycharges": [20, 70, 105, -5, 2**31 - 1, None],
    "totalcharges": [0, 600, 65_535, 65_536, -70_000, None],
    "churn": ["Yes", "No", "Yes", "No", "yes", None],
}
_EDGE_CASE_INTEGERS = [
    "50.5",
    "-3.75",
    "n/a",
    " 7",
    "1E2",
    "",
    12.9,
    -0.5,
    2**31,
    12345678.5,
    True,
]
_DECLARED_TYPES = {"int": "int32", "bigint": "int64", "date": "int32"}


def generate_edge_case_change_tables(random: Random) -> dict[str, list]:
    """Generate rows for the customer, identity, CSV and change tables, keyed by table name."""
    base_customers = {
        key: _generate_customer(random, key) for key in CUSTOMER_KEYS[::2]
    }
    base_identities = {
        key: _generate_identity(random, key) for key in IDENTITY_KEYS[::2]
    }
    archive_table = replace(IDENTITIES, namespace="Archive")
    topics = (
        _generate_topic_records(
            random,
            CUSTOMERS,
            _generate_change_log(
                random,
                CUSTOMERS,
                base_customers,
                CUSTOMER_KEYS,
                _generate_row_image,
                260,
            ),
        ),
        _generate_topic_records(
            random,
            IDENTITIES,
            _generate_change_log(
                random,
                IDENTITIES,
                base_identities,
                IDENTITY_KEYS,
                _generate_identity,
                50,
            ),
        ),
        _generate_topic_records(
            random,
            archive_table,
            _generate_change_log(
                random, archive_table, {}, IDENTITY_KEYS, _generate_identity, 10
            ),
        ),
    )
    training_rows = [
        _generate_customer(random, random.choice([*CUSTOMER_KEYS, None]))
        for _ in range(80)
    ]
    live_rows = [_generate_customer(random, key) for key in CUSTOMER_KEYS[4:]]
    return {
        "churn_base": [*base_customers.values(), make_customer("untouched")],
        "churn_live": [
            *live_rows,
            make_customer("untouched"),
            make_customer("new", churn="Yes"),
        ],
        "churn_train": training_rows + training_rows[:10],
        "identity_base": [*base_identities.values(), _generate_identity(random, 99)],
        "churn_csv": list(_generate_csv_lines(random)),
        "change_records": [row for topic in topics for row in topic],
    }


def _generate_customer(random: Random, key: str | None) -> dict:
    override_columns = random.sample(sorted(_COLUMN_VALUES), random.choice([0, 1, 8]))
    return make_customer(
        key, **{name: random.choice(_COLUMN_VALUES[name]) for name in override_columns}
    )


def _generate_row_image(random: Random, key: str) -> dict:
    image = _generate_customer(random, key)
    match random.randrange(8):
        case 0:
            image["monthlycharges"] = random.choice(_EDGE_CASE_INTEGERS)
        case 1:
            del image["partner"]
        case 2:
            image |= {
                "contract": "Weekly",
                "note": {"payload": ['{"op":"d"}', "line\nbreak"]},
            }
    return image


def _generate_identity(random: Random, key: int) -> dict:
    return {
        "id": key,
        "login_date": random.choice([19_800, 0, -400, None]),
        "first_name": random.choice(["Åse", "", None]),
        "last_name": "O'Test",
        "address": random.choice(['1 "Main" St\\2\nFlat\t3', "路😀", None]),
        "active": random.choice([True, False, None]),
    }


def _generate_change_log(
    random: Random,
    table: SourceTable,
    initial_rows: dict,
    keys: list,
    row_factory: Callable,
    length: int,
) -> Iterator[dict]:
    """Yield CDC payloads in LSN order, skewing about a third to the first key and dropping some."""
    rows = dict(initial_rows)
    for lsn in range(1, length + 1):
        commit_s = lsn * 28 // length * DAY_S + random.choice(
            [0, 0.001, 3600, DAY_S - 0.001]
        )
        metadata = {
            "commit_s": commit_s,
            "table": table,
            "tx_id": random.choice([lsn // 9, None]),
        }
        key = keys[0] if random.random() < 1 / 3 else random.choice(keys)
        op = random.choice(["c", "d", "move", "move", "lost", *"uuuuu"])
        if lsn % 70 == 0:
            snapshot_rows = random.sample(list(rows.values()), len(rows) * 2 // 3)
            yield from (
                payload("r", lsn, None, row, **metadata) for row in snapshot_rows
            )
        elif op in ("d", "move"):
            yield payload("d", lsn, rows.pop(key, row_factory(random, key)), **metadata)
            if op == "move":
                key = random.choice(keys)
                rows[key] = row_factory(random, key)
                yield payload("c", lsn, None, rows[key], **metadata)
        else:
            before, rows[key] = rows.get(key), row_factory(random, key)
            if op != "lost":
                yield payload(
                    op, lsn, before if op == "u" else None, rows[key], **metadata
                )


def _generate_topic_records(
    random: Random, table: SourceTable, change_log: Iterator[dict]
) -> Iterator[dict]:
    """Yield records with late arrivals, redeliveries, duplicates, tombstones and malformed data."""
    messages = []
    for change in change_log:
        image = change["before" if change["op"] == "d" else "after"]
        key = (
            to_json({table.key.name: image[table.key.name]})
            if random.random() < 0.9
            else None
        )
        for _ in range(random.choice([1, 1, 1, 2])):
            arrival_s = change["source"]["lsn"] * 120 + random.choice(
                [0, 0, 0, 500, 3 * DAY_S]
            )
            partition = random.randrange(2)
            messages.append(
                (arrival_s, _serialize_change(random, table, change), partition, key)
            )
            if change["op"] == "d":
                delay_s = random.choice([0, 1, 600, 600.000001, -1])
                messages.append((arrival_s + delay_s, None, partition, key))
    messages += [
        (random.randrange(DAY_S), value, 0, None)
        for value in _make_malformed_messages(table)
    ]
    offsets = Counter()
    messages.sort(key=lambda message: message[0] + random.randrange(200))
    for arrival_s, value, partition, key in messages:
        offsets[partition] += random.choice([1] * 12 + [2, 5, 64, 40_000])
        row = make_record(
            offsets[partition], value, partition, arrival_s, key, table.topic
        )
        yield from [row] * random.choice([1, 1, 1, 3])


def _serialize_change(random: Random, table: SourceTable, change: dict) -> str:
    columns = [
        {"type": _DECLARED_TYPES.get(field.type, field.type), "field": field.name}
        | ({} if field.name in (table.key.name, "gender") else {"optional": True})
        | ({"name": "made.up.Date"} if field.type == "date" else {})
        for field in table.fields
    ]
    image_schemas = [
        {"type": "struct", "fields": columns, "field": name}
        for name in ("before", "after")
    ]
    schema = {
        "type": "struct",
        "fields": [*image_schemas, {"type": "string", "field": "op"}],
    }
    return random.choice(
        [
            *[to_json({"schema": schema, "payload": change})] * 4,
            json.dumps({"payload": change, "schema": schema}, indent=1),
            to_json({"schema": None, "payload": change}),
            to_json(change),
            json.dumps(change),
        ]
    )


def _make_malformed_messages(table: SourceTable) -> list[str | dict]:
    valid_change = payload("c", 1, None, {table.key.name: 7}, table=table)
    return [
        *("", "null", "plain text", "{}", to_json([valid_change])),
        *(
            to_json(valid_change)[:-1],
            to_json(valid_change) + " and more",
            to_json(valid_change) * 2,
        ),
        *(
            {"schema": {}, "payload": value}
            for value in (None, to_json(valid_change), {})
        ),
        *(valid_change | {"op": op} for op in ("t", "C", None, "d")),
        *(
            valid_change | {"source": valid_change["source"] | {"lsn": lsn}}
            for lsn in ("12", 1.5, None)
        ),
        *(
            valid_change | {"after": after}
            for after in ({table.key.name: None}, "text", [])
        ),
    ]


def _generate_csv_lines(random: Random) -> Iterator[tuple]:
    header = ",".join(field.title for field in CUSTOMERS.fields)
    for file_name in ("padding.csv", "test/a.csv", "test/b.csv", "other/c.csv"):
        lines = [header, "", "\r", "short,line", "," * 20, "," * 21, '"open' + "," * 20]
        for _ in range(25):
            row = _generate_customer(
                random, random.choice([*CUSTOMER_KEYS, "é" * 20, "é" * 21])
            )
            row["tenure"] = random.choice(_EDGE_CASE_INTEGERS)
            row["churn"] = random.choice(["No", "N" * 11])
            buffer = io.StringIO()
            quoting = random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
                row.values()
            )
            lines.append(buffer.getvalue() + random.choice(["", "\r"]))
        random.shuffle(lines)
        yield from ((file_name, *line) for line in enumerate([header, *lines], 1))
