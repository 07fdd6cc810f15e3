"""Replaying captured change events reconstructs the source table."""

import json
from datetime import date

import pytest
from pyspark.sql.types import StructType
from changescore.changes.envelope import parse_change_events
from changescore.changes.replay import get_latest_state
from changescore.schemas import CUSTOMERS
from changescore.sources.tables import read_table
from tests.builders import make_customer, make_df, payload, make_record
from tests.compare import collect_rows


def test_redelivered_delete_does_not_override_insert_with_same_lsn(spark):
    delete = payload("d", 5, before=make_customer("k"))
    insert = payload("c", 5, after=make_customer("k"))
    stale_update = payload("u", 4, after=make_customer("k", tenure=1), commit_s=99)
    payloads = [delete, insert, delete, stale_update]
    records_df = make_df(
        spark, [make_record(*args) for args in enumerate(payloads)], "change_records"
    )
    state_df = get_latest_state(parse_change_events(records_df), CUSTOMERS)
    assert collect_rows(state_df.drop("commit_ts")) == [make_customer("k", lsn=5)]
