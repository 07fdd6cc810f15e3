"""Generators for edge-case metric samples, rules, targets, readings and logs.

All data is synthetic, and malformed lines are intentional.
"""

from collections.abc import Iterator
from math import nan
from random import Random

from changescore.metrics import charts
from tests.builders import timestamp_at, make_log_line, sample, to_json

_MONITORING_DURATION_S = 5400
_OUTAGE_S = range(1500, 2300)
_BROKER_VOLUME_LABELS = {"persistentvolumeclaim": "data-0-main-kafka-1"}

# One (metric, labels, possible values) tuple per series.
_SERIES = [
    *(
        ("queue", {"kubernetes_pod_name": pod}, [0, 1.005, 7.125])
        for pod in ("a", "b", "")
    ),
    (
        "queue",
        {"kubernetes_pod_name": "a", "note": "{{ $value }} $1\\ ü"},
        [0, -0.004, 3],
    ),
    *(
        ("leaders", {"team": team, "pod": pod}, [0, 1])
        for team in ("x", "")
        for pod in "ab"
    ),
    *(("up", {"instance": name}, [0, 0, 1]) for name in "ab"),
    ("requests_total", {"code": "500"}, [1, 5, 5, 80]),
    *(("fetch_latency_avg", {"pod": pod}, range(500)) for pod in "abc"),
    (charts.VOLUME_AVAILABLE, _BROKER_VOLUME_LABELS, [0, 10, 90]),
    (charts.VOLUME_CAPACITY, _BROKER_VOLUME_LABELS, [0, 100, 100]),
    (charts.VOLUME_CAPACITY, _BROKER_VOLUME_LABELS | {"zone": "z"}, [100]),
    (charts.VOLUME_AVAILABLE, {"persistentvolumeclaim": "data-main-kafka-1x"}, [1]),
    *(
        (
            charts.CONSUMER_LAG,
            {"consumergroup": group, "topic": "t", "partition": partition},
            [0, 0, 9],
        )
        for group in ("g", "")
        for partition in ("10", "9")
    ),
    *((charts.PARTITION_OFFSET, {"topic": name}, [1, 2]) for name in ("", "t")),
    (charts.PARTITION_OFFSET, {"topic": "__consumer_offsets"}, [1, 2]),
    *(
        (charts.CONTAINER_SEEN, {"container": "kafka", "id": name}, [0, 89, 90])
        for name in "abc"
    ),
    (charts.CONTAINER_SEEN, {"id": "d"}, [0, 200]),
]

_NAMING_RULES = [
    (
        5,
        r"shop<type=(.+), kind=(.*)><>(\w+)",
        "Shop_$1_$3",
        "GAUGE",
        [("k", "x"), ("k", "$2")],
    ),
    (
        7,
        r"shop<type=(.+), (.+)=(.+)><>(\d+)th",
        "shop_$1",
        "GAUGE",
        [("$2", "$3"), ("q", "0.$4")],
    ),
    (9, r"shop<type=(.+)><>(Count)?(Value)?", "shop_$1_$20", "COUNTER", []),
    (11, "never", "never", "GAUGE", []),
]
_BEANS = [
    "shop<type=Cart-Ü, kind=Big><>Value",
    "shop<type=Cart, kind=><>Count",
    "shop<type=Cart, namespace=own><>99th",
    "shop<type=Till><>Value",
    "Shop<type=Till><>Value",
    "shop<type=Till><>Value and more",
]


def _samples(
    random: Random, metric: str, labels: dict, possible_values: list
) -> Iterator[dict]:
    """Yield samples at or near ticks, with stale markers, conflicts, gaps and a shared outage."""
    seconds = random.randrange(0, 300, 10)
    current_value = random.choice(possible_values)
    while seconds < _MONITORING_DURATION_S:
        if random.random() < 0.3:
            current_value = random.choice(possible_values)
        sample_time_s = seconds + random.choice([0, 0, 0.000001, -0.000001])
        for _ in range(0 if seconds in _OUTAGE_S else random.choice([1, 1, 1, 3])):
            value = random.choice(
                [current_value] * 9 + [None, nan, random.choice(possible_values)]
            )
            if metric == charts.CONTAINER_SEEN and value is not None:
                value = timestamp_at(seconds).timestamp() - value
            label_pairs = [
                *labels.items(),
                *random.choice([[], [("unset", None)], [("empty", "")]]),
            ]
            row = sample(
                metric,
                sample_time_s,
                value,
                **dict(random.sample(label_pairs, len(label_pairs))),
            )
            yield row | {"target_id": random.choice([1, 3])}
        seconds += random.choice([10] * 5 + [30] * 20 + [300, 330, 600])


def _make_alert_rules() -> list[dict]:
    def make_rule(
        alert: str, shape: str, metric: str, *matchers: tuple, **overrides
    ) -> dict:
        return {
            **dict.fromkeys(("other_metric", "by_label"), ""),
            **dict.fromkeys(("window_s", "threshold", "for_s"), 0),
            **{
                "alert": alert,
                "shape": shape,
                "metric": metric,
                "matchers": list(matchers),
            },
            **{
                "other_matchers": [],
                "comparison": ">",
                "severity": "major",
                "summary": alert,
            },
            "description": "{{ $labels.note }}|{{ $labels.team }} is at {{ $value }}%",
            **overrides,
        }

    last_seen_metric = charts.CONTAINER_SEEN
    broker_matcher = ("container", "=", "kafka")
    capacity_selector = {"other_metric": charts.VOLUME_CAPACITY}
    running_selector = {
        "other_metric": last_seen_metric,
        "other_matchers": [broker_matcher],
    }
    return [
        make_rule("Queued", "threshold", "queue", for_s=70),
        make_rule(
            "Busy",
            "threshold",
            "queue",
            ("kubernetes_pod_name", "!~", "b|"),
            comparison="!=",
        ),
        make_rule(
            "Full",
            "ratio",
            charts.VOLUME_AVAILABLE,
            **capacity_selector,
            comparison="<",
            threshold=15,
        ),
        make_rule(
            "Leaderless",
            "sum",
            "leaders",
            by_label="team",
            comparison="!=",
            threshold=1,
        ),
        make_rule("Crowded", "sum", "leaders", threshold=2, for_s=30),
        make_rule(
            "Idle",
            "changes",
            charts.PARTITION_OFFSET,
            window_s=600,
            comparison="==",
            for_s=10,
        ),
        make_rule(
            "Restless",
            "changes",
            charts.PARTITION_OFFSET,
            ("topic", "!=", "t"),
            window_s=100,
        ),
        make_rule(
            "Gone",
            "absent",
            last_seen_metric,
            broker_matcher,
            ("id", "=~", "a"),
            ("zone", "=", ""),
            for_s=30,
        ),
        make_rule("NeverThere", "absent", "unknown", for_s=180),
        make_rule(
            "Restarting",
            "turnover",
            last_seen_metric,
            broker_matcher,
            **running_selector,
            window_s=300,
            threshold=1,
        ),
    ]


def _generate_reading(random: Random) -> tuple:
    is_bean = random.random() < 0.4
    names = (
        _BEANS
        if is_bean
        else ["container_network_bytes", "container_tasks_state", "plain"]
    )
    labels = random.choice(
        [
            None,
            {"container": "POD"},
            {"container": "app", "zone": "own", "node_ip": "", "job": None},
            {
                "container": "pod",
                "instance": "own",
                "exported_instance": "older",
                "job": "own",
            },
        ]
    )
    read_ts = timestamp_at(random.choice([0, 30]))
    value = random.choice([1.0, 2.0, nan, None])
    return random.randrange(64), read_ts, is_bean, random.choice(names), labels, value


def _generate_log_file(random: Random, file_id: int) -> Iterator[tuple]:
    pod = ("a", "a", "b", "under_score", "c")[file_id]
    path = f"/var/log/containers/{pod}_streams_side-car-{'0f' * 32}.log"
    # The first lines straddle the 1 MiB boundary where ordered scans split a file.
    offset = (1 << 20) - random.randrange(600)
    for _ in range(200 if file_id == 0 else 60):
        seconds = random.randrange(0, _MONITORING_DURATION_S, 30) + random.choice(
            [0, 0.0009, 0.001, -0.001]
        )
        text = random.choice(
            ["TimeOut!", "read_timeout", "timeouts", "ütimeout", "", "😀\t\n"]
        )
        text += random.choice(["\n", ""])
        line = make_log_line(text, seconds, random.choice(["stdout", "stderr"]))
        if random.random() < 0.2:
            timestamps = [
                "",
                "2024-02-30T00:00:00Z",
                "2024-03-01T00:00:00.999999999Z",
                "2024-03-01",
            ]
            timestamp_line = to_json(
                {"log": "timeout\n", "stream": "", "time": random.choice(timestamps)}
            )
            escaped_line = line.replace("TimeOut", r"Time\u004fut")
            line = random.choice(
                [
                    line[:-1],
                    line + "}",
                    "",
                    make_log_line(7),
                    timestamp_line,
                    timestamp_line,
                    escaped_line,
                ]
            )
        row = (
            file_id,
            offset,
            f"host-{file_id % 2}",
            f"agent-{file_id % 2}",
            path,
            line,
        )
        yield from [row] * random.choice([0, *[1] * 12, 2, 2])
        offset += len(line.encode()) + 1
