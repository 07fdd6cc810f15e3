"""Log entries are published exactly once, partitioned round-robin; other lines are quarantined."""

from changescore.logs.tailing import LogTailer, match_files
from changescore.plans import logs
from changescore.sinks.tables import BatchTable
from tests.builders import add_parquet_file, make_log_line
from tests.compare import collect_tuples


def test_rerun_ships_only_new_entries_and_resumes_round_robin(spark, tmp_path):
    for offsets in ([0, 100], [100, 200, 300], []):
        lines = [
            (1, offset, "host", "agent", "/a.log", make_log_line("same"))
            for offset in offsets
        ]
        add_parquet_file(tmp_path, "container_logs", lines)
        shipped_df = logs.ship_logs_to_topic(
            spark, str(tmp_path), f"{tmp_path}/out", "logs"
        )
    assert collect_tuples(shipped_df, "byte_offset", "partition_no") == [
        (0, 0),
        (100, 1),
        (200, 2),
        (300, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/topics/logs").count() == 4


def test_tailer_handles_appends_rotation_and_truncation(spark, tmp_path):
    def write_and_poll(name, mode, data):
        with open(tmp_path / name, mode) as file:
            file.write(data)
        tailer = LogTailer(
            spark, f"{tmp_path}/spool", f"{tmp_path}/*.log", "host", "agent", 3
        )
        tailer.poll()
        return tailer

    write_and_poll("a b+.log", "ab", b"same\nsame\n\ncaf\xc3")
    (tmp_path / "a b+.log").rename(tmp_path / "a b+.log.20240301-120000")
    (tmp_path / "a b+.log").write_bytes(b"same\nsame\n\ncaf\xc3\xa9 again\n")
    write_and_poll("a b+.log.20240301-120000", "ab", b"\xa9\r\nnever finished")
    files_df = write_and_poll("a b+.log", "wb", b"new\n").files()
    lines_df = (
        BatchTable(spark, f"{tmp_path}/spool/lines")
        .read()
        .join(files_df, ["file_id", "file_path"])
    )
    assert set(collect_tuples(lines_df, "file_path")) == {(f"{tmp_path}/a b+.log",)}
    assert collect_tuples(lines_df, "generation", "byte_offset", "raw_line") == [
        *((1, *line) for line in [(0, "same"), (5, "same"), (10, ""), (11, "café\r")]),
        *(
            (2, *line)
            for line in [(0, "same"), (5, "same"), (10, ""), (11, "café again")]
        ),
        (3, 0, "new"),
    ]


def test_rotated_files_are_matched_after_renumbering():
    def make_file_info(name, size, modified, **extra_fields):
        return {
            "name": name,
            "size": size,
            "modified": modified,
            "head": b"alike",
            **extra_fields,
        }

    tracked_files = [
        make_file_info("a.log.2", 10, 1, generation=1, was_current=False),
        make_file_info("a.log.1", 20, 2, generation=2, was_current=False),
        make_file_info("a.log", 25, 3, generation=3, was_current=True),
    ]
    listed_files = [
        make_file_info("a.log.2", 20, 2),
        make_file_info("a.log.1", 30, 4),
        make_file_info("a.log", 40, 5),
    ]
    matched_files = match_files(listed_files, tracked_files, generations=3)
    assert [(file["generation"], file["copied"]) for file in matched_files] == [
        (2, 20),
        (3, 25),
        (4, 0),
    ]
