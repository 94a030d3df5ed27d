"""Check reports on small synthetic inputs against hand-calculated results."""

from datetime import date
from math import nan

import pytest

from emberline.plans.credit import formula_reports, onboarding, portfolio
from emberline.plans.models import drift
from emberline.plans.sensors import batches, daily, incidents
from tests.support.compare import assert_rows_equal
from tests.support.tables import LANDED_AT, at, make_log_series, write_tables

MAR_1, MAR_2, MAR_3, MAR_8, MAR_9 = (date(2024, 3, day) for day in (1, 2, 3, 8, 9))

LOGS = [
    ("A", "2024-03-01 09:00:00", 99.9, "on", MAR_1),
    ("A", "2024-03-01 09:00:00", 99.9, "on", MAR_1),
    ("a", "2024-03-02 09:00:00", 100.0, "on", MAR_1),
    (None, "noon", nan, None, MAR_3),
    ("A", "2024-03-02 08:59:59", None, "", MAR_3),
]
CUSTOMERS = [
    ("a", 20_000, 10, 800, "A", at("2024-01-31")),
    ("b", 999, 20, 600, "C", at("2024-01-01")),
    ("c", -1, None, 600, "B", None),
    ("d", None, 40, None, "", None),
]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_rows_equal(
            query(spark, write_tables(tmp_path, **tables)), expected, tolerance=1e-9
        )

    return assert_query_result


def test_batch_quality(expect):
    expected = [(MAR_1, 3, 2, 2, 1, 0, 0, 0, 1, 1), (MAR_3, 2, 1, 0, 0, 2, 1, 1, 0, 0)]
    expect(batches.batch_quality_report, expected, sensor_logs=LOGS)


def test_empty_batches(expect):
    expected = [
        (MAR_1, 3, 2, "load"),
        (MAR_2, 0, 0, "nothing_to_do"),
        (MAR_3, 2, 0, "empty_load"),
    ]
    expect(batches.guard_empty_batches, expected, sensor_logs=LOGS)


def test_late_readings(expect):
    reassignments = [(MAR_1, MAR_1, 0)] * 3 + [(MAR_3, MAR_3, 0), (MAR_1, MAR_3, 2)]
    expected = [
        (*reassignment, *reading[:4])
        for reassignment, reading in zip(reassignments, LOGS)
    ]
    expect(batches.refile_late_readings, expected, sensor_logs=LOGS)


def test_uptime(expect):
    states = [
        ("08:30", " ON"),
        ("08:55", "on"),
        ("08:55", "off"),
        ("09:05", "on"),
        ("09:06", "on"),
    ]
    logs = [
        ("A", f"2024-03-02 {time}:00", None, state, MAR_2) for time, state in states
    ]
    expected = [("A", MAR_1, 900, 600, 1), ("A", MAR_2, 60, 0, 1)]
    expect(incidents.sensor_uptime, expected, sensor_logs=logs)


def test_reporting_gaps(expect):
    logs = make_log_series("A", "2024-03-18 07:00:00", 3600, [1, 1])
    logs += make_log_series("B", "2024-03-18 06:00:00", 3601, [1, 1])
    first_ts = at("2024-03-18 06:00:00")
    last_ts = at("2024-03-18 07:00:01")
    expected = [("B", first_ts, last_ts, 3601), ("B", last_ts, None, 7199)]
    expect(incidents.sensor_silences, expected, sensor_logs=logs)


def test_week_over_week(expect):
    logs = make_log_series("A", "2024-03-01 10:00:00", 1, [20, 40, 19.99]) * 2
    logs += make_log_series("A", "2024-03-09 08:59:59", 1, [150, 60])
    expected = [
        ("A", MAR_1, 2, 30, 0, None),
        ("A", MAR_8, 1, 150, 2, 30),
        ("A", MAR_9, 1, 60, 0, None),
    ]
    expect(daily.sensor_week_over_week, expected, sensor_logs=logs)


def test_hottest_sensors(expect):
    readings = {
        "z": [100, 101],
        "y": [120, 151],
        "cool": [99],
        **dict.fromkeys("abcdefghZ", [110]),
    }
    logs = [
        row
        for sensor, temps in readings.items()
        for row in make_log_series(sensor, "2024-03-01 10:00:00", 1, temps)
    ]
    ranked = [
        ("z", 2, 101),
        ("y", 1, 120),
        *((sensor, 1, 110) for sensor in "Zabcdefg"),
    ]
    expected = [(MAR_1, rank, *entry) for rank, entry in enumerate(ranked, 1)]
    expect(daily.hottest_sensors_per_day, expected, sensor_logs=logs + logs[-3:])


def test_portfolio(expect):
    expected = [
        *(("A", month, 1, 10, 20_000, 800) for month in ("2024-01", "all")),
        ("B", "2024-01", 1, 20, 999, 600),
        ("B", "unknown", 1, 0, -1, 600),
        ("B", "all", 2, 20, 998, 600),
        *(("unscored", month, 1, 40, 0, None) for month in ("unknown", "all")),
        ("all", "2024-01", 2, 30, 20_999, 700),
        ("all", "unknown", 2, 40, -1, 600),
        ("all", "all", 4, 70, 20_998, 2000 / 3),
    ]
    expect(portfolio.grade_portfolio, expected, customers=CUSTOMERS)


def test_grade_migration(expect):
    new_scores = [("b", 100), ("b", 800), ("a", None), ("C", 100)]
    updates = [
        (n, user, score, "B", LANDED_AT) for n, (user, score) in enumerate(new_scores)
    ]
    expected = [
        ("A", "unscored", 1, 10, 1),
        ("B", "A", 1, 20, 0.5),
        ("B", "B", 1, 0, 0.5),
    ]
    expected += [("unscored", "unscored", 1, 40, 1)]
    expect(
        portfolio.grade_migration, expected, customers=CUSTOMERS, score_updates=updates
    )


def test_percentiles(expect):
    expected = [("a", 800, 1, 1), ("b", 600, 2, 2 / 3), ("c", 600, 2, 2 / 3)]
    expect(portfolio.score_percentiles, expected, customers=CUSTOMERS)


def test_backtest(expect):
    outcomes = [("a", 0), ("a", 0), ("b", 1), ("c", 0), ("c", None), ("d", 1), ("e", 1)]
    loans = [
        (n, user, MAR_1, 1, 1, outcome) for n, (user, outcome) in enumerate(outcomes)
    ]
    expected = [(600, 2, 1, 1, 1 / 3, 2.5 / 3), (800, 2, 0, 1, 1, 2.5 / 3)]
    expect(portfolio.score_backtest, expected, customers=CUSTOMERS, loan_outcomes=loans)


def test_score_ranges(expect):
    expected = [
        ("a", 200, 500, 800, 1 / 301, 200 / 301, 100 / 301),
        ("b", 0, 300, 600, 0, 1 / 301, 300 / 301),
        ("c", -10, 290, 590, 0, 0, 1),
        ("d", *[None] * 6),
    ]
    expect(formula_reports.score_ranges, expected, customers=CUSTOMERS)


def test_stored_score_audit(expect):
    expected = [
        ("b", 999, 600, "C", "wrong_grade"),
        ("c", -1, 600, "B", "out_of_reach"),
    ]
    expected += [
        ("d", None, None, "", "grade_without_score"),
        ("e", 90_000, 991, "A", "above_cap"),
    ]
    high_income_customers = [
        (user, 90_000, 1, score, "A", None) for user, score in [("e", 991), ("f", 990)]
    ]
    expect(
        formula_reports.audit_stored_scores,
        expected,
        customers=CUSTOMERS + high_income_customers,
    )


def test_key_conflicts(expect):
    entries = [(1, "a"), (1, "a"), (1, None), (1, "x"), (2, "x"), (2, "A")]
    applicants = [(n, *entry, None, None, LANDED_AT) for n, entry in enumerate(entries)]
    expected = [(1, 4, 1, 1, 1, 1, False), (2, 2, 0, 0, 0, 1, True)]
    expect(
        onboarding.batch_key_conflicts,
        expected,
        applicants=applicants * 2,
        customers=CUSTOMERS,
    )


def test_drift(expect):
    # Income decile boundaries are 10 (first five) and 20 (last four); loan_amt's are all 7.
    loans = [(n, None, None, income, 7, 0) for n, income in enumerate([10, 20, 0])]
    applicants = [(0, 1, None, "20.0", "7", LANDED_AT)] * 2 + [
        (1, 1, "a", "21", "7", LANDED_AT)
    ]
    applicants += [(2, 1, "a", "5", "0", LANDED_AT)]
    bin_counts = {("income", 1): (1, 0), ("income", 6): (1, 1), ("income", 10): (0, 1)}
    bin_counts[("loan_amt", 1)] = (2, 2)
    expected = [
        (MAR_1, feature, bin_no, *bin_counts.get((feature, bin_no), (0, 0)), psi)
        for feature, psi in [("income", 0.3138892253337456), ("loan_amt", 0.0)]
        for bin_no in range(1, 11)
    ]
    expect(drift.applicant_drift, expected, loan_outcomes=loans, applicants=applicants)
