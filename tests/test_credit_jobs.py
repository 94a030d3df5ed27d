"""Tests for what the credit jobs write, report and leave unchanged across runs."""

import json
from dataclasses import replace

import pytest

from emberline.errors import EmptyBatchError
from emberline.plans.credit import onboarding, request_bodies
from emberline.schemas import APPLICANTS, REQUEST_BODIES
from emberline.sources.inputs import read_input
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import LANDED_AT, EDGE_CASE_ROWS, make_dataframe

RERUN_OPTIONS = {onboarding.insert_scored_batches: {"on_empty": "pass"}}


@pytest.fixture
def lake(lake, odd_dir):
    return replace(lake, origin=odd_dir)


@pytest.fixture
def read(spark, odd_dir):
    return lambda name: read_input(spark, odd_dir, name)


def test_rejected_batches_are_reported_and_do_not_block_later_batches(spark, lake):
    batches = [["a", None], ["a", "b"], ["b", "c"], ["c"]]
    batches += [["d", "d"], ["e", "C001"], ["d", "e"]]
    entries = [
        (batch_id, user) for batch_id, users in enumerate(batches) for user in users
    ]
    rows = [(index, *entry, "1", "1", LANDED_AT) for index, entry in enumerate(entries)]
    onboarding.insert_scored_batches(lake, make_dataframe(spark, rows, APPLICANTS))
    assert_rows_equal(
        lake.table("reports/refused_batches").read().drop("run_at"),
        [
            (0, "invalid_row"),
            (2, "key_of_earlier_batch"),
            (4, "repeated_key"),
            (5, "stored_key"),
        ],
    )
    assert lake.customers().read().count() == len(EDGE_CASE_ROWS["customers"]) + 5


def test_load_writes_report_then_raises_when_all_batches_are_rejected(spark, lake):
    conflicting_df = make_dataframe(
        spark, [(1, 1, "C001", "1", "1", LANDED_AT)], APPLICANTS
    )
    with pytest.raises(EmptyBatchError):
        onboarding.insert_scored_batches(lake, conflicting_df)
    assert_rows_equal(
        lake.table("reports/refused_batches").read().drop("run_at"), [(1, "stored_key")]
    )


def test_responses_preserve_request_order_and_rejections_include_reason(spark, lake):
    records = [
        {"user_id": "C003", "income": 8000, "loan_amt": 1000},
        {"user_id": "C001", "income": "5000", "loan_amt": 2000.0},
    ]
    bodies = [records, [], [*records, {"user_id": "C002", "income": 1}], records[0]]
    rows = [(index, LANDED_AT, json.dumps(body)) for index, body in enumerate(bodies)]
    request_bodies.answer_requests(lake, make_dataframe(spark, rows, REQUEST_BODIES))

    responses = collect_rows(lake.table("score_responses").read())
    assert {request_id: json.loads(body) for request_id, body in responses} == {
        0: [
            {"user_id": "C003", "credit_score": 654, "grade": "B"},
            {"user_id": "C001", "credit_score": 570, "grade": "C"},
        ],
        1: [],
    }
    assert_rows_equal(
        lake.table("quarantine/score_requests").read().drop("run_at"),
        [
            (*rows[2], "invalid loan_amt in record 3"),
            (*rows[3], "not a JSON array of objects"),
        ],
    )
