"""Python reference implementations of jobs that are hard to express in SQL.

These process one row at a time and share no code with the jobs under test.
"""

import csv
import hashlib
import json
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np

from tests.support.tables import CSV_HEADER

RUN_AT = datetime(2024, 3, 18)


def group_by_first_column(rows):
    """Group rows by their first column, mapping each key to tuples of the remaining values."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def score(user_id, income):
    base_score = (
        300 + int(hashlib.md5(f"42:score:{user_id}".encode()).hexdigest()[:8], 16) % 301
    )
    credit_score = min(990, base_score + income // 1000 * 10)
    return credit_score, "CBA"[(credit_score >= 600) + (credit_score >= 800)]


def whole(text, bits):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", text):
        return None
    number = int(text.split(".")[0])
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def parse_timestamp_strict(text, fmt="%Y-%m-%d %H:%M:%S"):
    try:
        timestamp = datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.strftime(fmt) == text else None


def to_float32(number):
    return None if number is None else float(np.float32(float(number)))


def parse_json_objects(body):
    """Parse a JSON array of objects with numbers as Decimals. Return None for any other input."""
    try:
        value = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(v, dict) for v in value)
        else None
    )


def parse_sensor_file(path, body):
    """Return a JSON file's date and raw readings. Either is None if it cannot be parsed."""
    name_match = re.fullmatch(r"sensor_data_([0-9]{8})\.json", path.split("/")[-1])
    file_timestamp = name_match and parse_timestamp_strict(name_match[1], "%Y%m%d")
    objects = parse_json_objects(body)

    def extract_field(record, name):
        value = record.get(name)
        if name == "temperature":
            return float(value) if isinstance(value, Decimal) else None
        return value if isinstance(value, str) else None

    field_names = ["sensor_id", "timestamp", "temperature", "status"]
    records = objects and [
        tuple(extract_field(record, name) for name in field_names) for record in objects
    ]
    return file_timestamp and file_timestamp.date(), records


def is_normal(reading):
    return reading[2] is not None and reading[2] < 100


def file_audit(files):
    latest_id_by_path = {path: file_id for file_id, path, _, _ in sorted(files)}
    for file_id, path, _, body in files:
        ds, records = parse_sensor_file(path, body)
        status = "malformed" if records is None else "ok" if records else "empty"
        counts = (
            (None, None)
            if records is None
            else (len(records), sum(map(is_normal, records)))
        )
        yield file_id, ds, status if ds else "misnamed", latest_id_by_path[
            path
        ] != file_id, *counts


def raw_records(files):
    for file_id, path, _, body in files:
        ds, records = parse_sensor_file(path, body)
        for position, record in enumerate(ds and records or [], 1):
            yield file_id, position, ds, *record


def transformed(files):
    latest_by_path = {row[1]: row for row in sorted(files)}
    for _, _, ds, *reading in raw_records(latest_by_path.values()):
        sensor_id, timestamp, celsius, status = reading
        if is_normal(reading):
            yield ds, sensor_id or None, parse_timestamp_strict(
                timestamp
            ), celsius, status or None, celsius * 1.8 + 32


def iter_loaded_readings(files):
    for file in files:
        for _, sensor_id, timestamp, celsius, _, fahrenheit in transformed([file]):
            if len(sensor_id or "") <= 50:
                yield sensor_id, timestamp, to_float32(celsius), to_float32(
                    fahrenheit
                ), RUN_AT


def parse_csv_records(body):
    """Parse a CSV file into readings as they would be stored, or return None if it is invalid."""
    header, *lines = re.split(r"\r?\n", body)
    number_pattern = re.compile(r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?")
    records = []
    for line in filter(None, lines):
        try:
            sensor_id, timestamp, celsius, _, fahrenheit = next(
                csv.reader([line.replace("\r", " ")], strict=True)
            )
        except (csv.Error, ValueError):
            return None
        numbers_valid = number_pattern.fullmatch(celsius) and number_pattern.fullmatch(
            fahrenheit
        )
        if (
            len(sensor_id) > 50
            or (timestamp and not parse_timestamp_strict(timestamp))
            or not numbers_valid
        ):
            return None
        temperatures = to_float32(celsius or None), to_float32(fahrenheit or None)
        records.append(
            (sensor_id or None, parse_timestamp_strict(timestamp), *temperatures)
        )
    return records if header == CSV_HEADER else None


def table_after_load(files, stored):
    records = [
        record for *_, body in sorted(files) for record in parse_csv_records(body) or []
    ]
    first_id = max((row[0] for row in stored), default=0) + 1
    return stored + [
        (key, *record, RUN_AT) for key, record in enumerate(records, first_id)
    ]


def reconciled(files, stored):
    table_counts = Counter(row[1:4] for row in stored)
    for file_id, _, _, body in files:
        records = parse_csv_records(body)
        if records is None:
            yield file_id, None, None, None, "unloadable"
            continue
        file_counts = Counter(record[:3] for record in records)
        n_stored = sum(n for key, n in file_counts.items() if table_counts[key])
        n_duplicated = sum(n for key, n in file_counts.items() if table_counts[key] > n)
        status_checks = {
            "empty": not records,
            "missing": not n_stored,
            "partial": n_stored < len(records),
            "doubled": n_duplicated,
            "loaded": True,
        }
        yield file_id, len(records), n_stored, n_duplicated, next(
            filter(status_checks.get, status_checks)
        )


def request_results(requests):
    def parse_amount(value):
        text = format(value, "f") if isinstance(value, Decimal) else value
        return whole(text, 64) if isinstance(text, str) else None

    def is_valid(record):
        amounts = parse_amount(record.get("income")), parse_amount(
            record.get("loan_amt")
        )
        return isinstance(record.get("user_id"), str) and None not in amounts

    for request_id, _, body in requests:
        records = parse_json_objects(body)
        accepted = records is not None and all(map(is_valid, records))
        if not accepted or not records:
            yield request_id, 0, accepted, None, None, None
            continue
        for position, record in enumerate(records, 1):
            user_id = record["user_id"]
            yield request_id, position, True, user_id, *score(
                user_id, parse_amount(record["income"])
            )


def table_after_insert(applications, customers):
    customers_by_id = {row[0]: row for row in customers}
    for _, batch in sorted(
        group_by_first_column(row[1:5] for row in set(applications)).items()
    ):
        user_ids = [user_id for user_id, _, _ in batch]
        is_valid = all(
            user_id is not None
            and len(user_id) <= 50
            and None not in (whole(income, 32), whole(loan_amt, 32))
            for user_id, income, loan_amt in batch
        )
        if (
            is_valid
            and len(set(user_ids)) == len(user_ids)
            and customers_by_id.keys().isdisjoint(user_ids)
        ):
            for user_id, income, _ in batch:
                customers_by_id[user_id] = (
                    user_id,
                    None,
                    None,
                    *score(user_id, whole(income, 32)),
                    RUN_AT,
                )
    return customers_by_id.values()


def smoothed(series, weight=0.2):
    for sensor_id, readings in group_by_first_column(series).items():
        ewma = None
        for timestamp, celsius in sorted(readings):
            ewma = celsius if ewma is None else weight * celsius + (1 - weight) * ewma
            yield sensor_id, timestamp, celsius, ewma


def normal_ranges(readings):
    for sensor_id, rows in group_by_first_column(readings).items():
        inliers, iterations = [row[-1] for row in rows], 0
        while iterations < 10:
            mean, max_deviation = (
                statistics.fmean(inliers),
                3 * statistics.pstdev(inliers) + 1e-6,
            )
            remaining = [
                celsius for celsius in inliers if abs(celsius - mean) <= max_deviation
            ]
            if len(remaining) == len(inliers):
                break
            inliers, iterations = remaining, iterations + 1
        yield sensor_id, len(rows), iterations, len(inliers), statistics.fmean(
            inliers
        ), min(inliers), max(inliers)
