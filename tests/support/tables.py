"""Input tables for tests. All IDs, amounts and malformed strings are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.schemas import INPUT_TABLES
from emberline.sources.inputs import stream_input

at = datetime.fromisoformat

CSV_HEADER = "sensor_id,timestamp,temperature,status,temperature_f"
LANDED_AT = at("2024-03-01 00:00:00")
MAX_LENGTH_TEXT = "🔥" * 50
OVERLENGTH_TEXT = "x" * 51


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for table_name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(table_name, []), schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_log_series(
    sensor_id: str, start: str, step_seconds: int, temperatures: Sequence[float]
) -> list[tuple]:
    """Build log rows `step_seconds` apart, assigning each to the batch for its logical date."""
    timestamps = [
        at(start) + timedelta(seconds=step_seconds * index)
        for index in range(len(temperatures))
    ]
    return [
        (
            sensor_id,
            str(timestamp),
            celsius,
            "on",
            (timestamp - timedelta(hours=9)).date(),
        )
        for timestamp, celsius in zip(timestamps, temperatures)
    ]


def _build_sensor_logs() -> list[tuple]:
    first_ds = date(2024, 2, 28)
    middle_ds = date(2024, 3, 4)
    last_ds = date(2024, 3, 11)
    sensor_ids = [
        None,
        "",
        " ",
        "SENSOR_1 ",
        " sensor_001",
        "ſENSOR_1",
        'a,"b"\\',
        "#1",
        MAX_LENGTH_TEXT,
        OVERLENGTH_TEXT,
    ]
    sensor_ids += [
        "SENSOR_1\n",
        "SENSOR_" + "9" * 18,
        "SENSOR_" + "9" * 19,
        "SENSOR_１",
        "\uffff",
    ]
    timestamps = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-03-04 24:00:00",
        "2024-03-04 10:00:60",
    ]
    timestamps += [
        "2024-03-04T10:00:00",
        "2024-3-04 10:00:00",
        "2024-03-04 10:00:00\n",
        "2024-03-04",
    ]
    timestamps += [" 2024-03-04 10:00:00", "0000-01-01 00:00:00", "2024-03-04 10:00:0Z"]
    timestamps += ["2024-03-04 08:59:59", "2024-03-04 09:00:00", "2024-02-29 12:00:00"]
    timestamps += ["1969-12-31 23:59:59", "2000-01-01 00:00:00", "2024-11-03 01:30:00"]
    temperatures = [
        None,
        nan,
        inf,
        -999.0,
        0.0,
        19.99,
        20.0,
        99.999999,
        100.0,
        150.0,
        850.0,
    ]
    temperatures += [2.675, 0.125, -0.375]
    statuses = [
        None,
        "",
        "OFF",
        " on ",
        "\ton",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        "점검중",
        "off",
        "on",
    ]
    return [
        *[
            (sensor_id, "2024-02-28 12:00:00", c, "on", first_ds)
            for sensor_id in sensor_ids
            for c in (50.5, 120.0)
        ],
        *[("SENSOR_2", timestamp, 72.84, "on", middle_ds) for timestamp in timestamps],
        *[
            ("SENSOR_1", "2024-03-11 10:00:00", celsius, "on", last_ds)
            for celsius in temperatures * 2
        ],
        *[
            ("SENSOR_3", f"2024-03-04 10:{i:02d}:00", 60.0, s, middle_ds)
            for i, s in enumerate(statuses)
        ],
        ("SENSOR_3", "2024-03-04 10:11:00", 61.0, "off", middle_ds),
        ("SENSOR_3", "2024-03-04 10:11:00", 60.0, "on", last_ds),
        ("SENSOR_3", "2024-03-11 10:11:00", 64.0, "on", last_ds),
        ("SENSOR_4", "2024-03-18 08:00:00", 64.0, "on", last_ds),
        (None, None, None, None, date(2024, 3, 6)),
        (None, None, None, None, date(2024, 3, 6)),
        *make_log_series(
            "SENSOR_5", "2024-03-01 23:15:00", 900, [90, 100, 130, 101, 110, 99, 140]
        ),
        *make_log_series(
            "SENSOR_6", "2024-03-01 22:00:00", 40_000, [70] * 5 + [71] * 4
        ),
        *make_log_series(
            "SENSOR_7", "2024-03-10 00:30:00", 1800, [40, 110, 45, 120, 50, 55]
        ),
        *make_log_series("SENSOR_8", "2024-03-10 01:00:01", 901, [101, 102, 103]),
        *make_log_series("SENSOR_9", "2024-03-09 22:00:00", 3601, [30, 31, 32, 33]),
    ]


def _build_sensor_readings() -> list[tuple]:
    noon = at("2024-02-12 12:00:00")
    loaded_at = at("2024-02-13 00:00:00")
    readings = [
        *[
            ("SENSOR_1", noon + timedelta(minutes=i), 60.1 + i % 7, 140.0)
            for i in range(30)
        ],
        *[("SENSOR_2", noon + timedelta(minutes=i), 30.0, 86.0) for i in range(29)],
        *[
            ("SENSOR_3", noon, celsius, f)
            for celsius in (None, nan, 25.03)
            for f in (1.0, 2.0)
        ],
        *[(None, noon, 5.0, 41.0), ("SENSOR_3", None, 5.0, 41.0)] * 2,
        ("SENSOR_3 ", noon, 25.03, 77.054),
        ("SENSOR_2", at("2024-03-04 09:00:00"), 1.0, 33.8),
        (None, None, None, None),
    ]
    return [(3 * index + 5, *row, loaded_at) for index, row in enumerate(readings)]


def _build_sensor_files() -> list[tuple]:
    valid_record = {
        "sensor_id": "S",
        "timestamp": "2024-03-10 02:30:00",
        "temperature": 25.03,
    }
    valid_body = json.dumps([valid_record])
    edge_case_records = [
        {},
        {"sensor_id": 7, "timestamp": ["x"], "temperature": 69, "status": True},
        {"sensor_id": "", "timestamp": "", "temperature": -1e-7, "status": ""},
        {"status": ' a,"b"\r\n\\', "temperature": 99.5, "sensor_id": OVERLENGTH_TEXT},
        {"temperature": "50"},
        {"temperature": True},
        {"temperature": 100},
        {"temperature": 10**40},
        {"probe": {"temperature": 20, "note": "}, {"}},
        {"Temperature": 20},
    ]
    bodies = [
        valid_body,
        json.dumps([valid_record, valid_record, *edge_case_records], indent=2),
        "[]",
        " [ ]\n",
        "",
        "null",
    ]
    bodies += [
        "text",
        json.dumps(valid_record),
        valid_body[:-1],
        valid_body + "]",
        valid_body + valid_body,
        valid_body + ",[]",
        valid_body + " x",
    ]
    bodies += [
        valid_body[:-1] + suffix for suffix in (",]", ",1]", ",null]", ",[]]", ',""]')
    ]
    bodies += [
        '[{"temperature": NaN}]',
        "[{'temperature': 1}]",
        '[{"temperature": 01}]',
    ]
    bodies += ['[{"temperature": 120, "temperature": 2.5e1}]', '[{"status": "a\nb"}]']
    bodies += [
        '[{"temperature": 1, "status": {"a": 1, "a": 2}}]',
        '[]], "items": [[{}], [{}]',
    ]
    bodies += ['[{"temperature": 1, "_seal": {}, "fault": 1}]']
    files = [
        (f"line_{index}/sensor_data_20240301.json", body)
        for index, body in enumerate(bodies)
    ]
    names = [
        "sensor_data_20240229.json",
        "sensor_data_20240230.json",
        "Sensor_data_20240301.json",
    ]
    names += ["a/sensor_data_20240301.json.tmp", "a/xsensor_data_20240301.json", ""]
    files += [(name, valid_body) for name in names]
    files += [("b/sensor_data_20240302.json", body) for body in (valid_body, "broken")]
    files += [("b/sensor_data_20240303.json", body) for body in ("broken", valid_body)]
    return [
        (10 * index, path, LANDED_AT, body) for index, (path, body) in enumerate(files)
    ]


def _build_load_files() -> list[tuple]:
    loaded_line = "SENSOR_2,2024-02-12 12:00:00,30.0,on,86.0"
    duplicated_line = "SENSOR_3,2024-02-12 12:00:00,25.03,on,77.054"
    missing_line = '"a,""b""",2024-03-10 02:30:00,-1.5e1,"",.5'
    valid_files = [
        [loaded_line],
        [duplicated_line],
        [duplicated_line, duplicated_line],
        [missing_line],
        [loaded_line, missing_line],
    ]
    valid_files += [[",,,,"], [f"{MAX_LENGTH_TEXT},,+7.,\r,1"], ['a"",,1,5" probe,2']]
    invalid_lines = [
        "a,,1,on",
        "a,,1,on,2,3",
        f"{OVERLENGTH_TEXT},,1,on,2",
        "a,2024-02-30 00:00:00,1,on,2",
        " ",
    ]
    invalid_lines += [
        "a,,NaN,on,2",
        "a,,1,on, 2",
        'a,,"1,5",on,2',
        '"a"b,,1,on,2',
        'a,,1,"x\ny",2',
    ]
    invalid_lines += ["a,,1d,,"]
    files = valid_files + [[loaded_line, line] for line in invalid_lines]
    bodies = ["\n".join([CSV_HEADER, *lines, ""]) for lines in files]
    bodies += [
        "",
        "\n",
        loaded_line,
        CSV_HEADER,
        CSV_HEADER + "\r\n",
        f"\n{CSV_HEADER}\n{loaded_line}",
    ]
    bodies += [
        f"{CSV_HEADER}\r\n\r\n{missing_line}\r\n\n{loaded_line}",
        f"{CSV_HEADER},extra\n{loaded_line}",
    ]
    return [
        (1000 - 7 * index, "line_1/a.csv", LANDED_AT, body)
        for index, body in enumerate(bodies)
    ]


def _build_customers() -> list[tuple]:
    old_ts = at("2022-05-01")
    year_ago_ts = at("2023-03-19")
    newer_ts = at("2023-03-12 02:30:00.25")
    return [
        ("C001", 5000, 2000, None, None, old_ts),
        ("C001 ", -1, 2000, None, "A", None),
        ("c001", 2**31 - 1, 2**31 - 1, None, "", newer_ts),
        ("", -(2**31), 0, 0, "C", old_ts),
        (MAX_LENGTH_TEXT, 39_000, 2**31 - 1, 990, "A", year_ago_ts),
        ("O'Neil\\", None, 100, None, None, year_ago_ts),
        ("C002", 999, None, None, None, newer_ts),
        ("C003", 20_000, 1, 800, "B", year_ago_ts - timedelta(seconds=1)),
        ("C004", 20_000, 1, 801, "A", None),
        ("C005", None, -5, 991, None, old_ts),
        ("C006", 80_000, 1, 990, "A", old_ts),
        ("C007", 1000, 1, 600, "B ", old_ts),
    ]


def _build_applicants() -> list[tuple]:
    amounts = [
        "5000.0",
        "+0005",
        "-1",
        "2147483647",
        "-2147483648",
        "2147483648",
        "5000.5",
        "5.",
    ]
    amounts += [
        None,
        "",
        " 1",
        "1\n",
        "5,000",
        "4e3",
        "７２００",
        "9" * 30,
        "0" * 30 + "7.00",
    ]
    batches = [
        *[[(f"C1{index}", amount, "1")] for index, amount in enumerate(amounts)],
        [("N1", "1", "1"), ("N2", "1", "x")],
        [("N1", "2000", "1"), ("N3", "45000", "1")],
        [("N3", "1", "1"), ("N4", "1", "1")],
        [("N4", "9000", "1"), ("N5", "1", "1")],
        [("N6", "1", "1"), ("N6", "2", "1")],
        [("N7", "1", "1"), ("C001", "5000", "2000")],
        [(None, None, None), (None, "1", "1"), (OVERLENGTH_TEXT, "1", "1")],
        [
            ("", "1", "1"),
            (MAX_LENGTH_TEXT, "39000", "5"),
            ("C001 ", "7", "7"),
            ("C002", "999", "1"),
        ],
        *[[("C003", "20000", "1")]] * 4,
    ]
    entries = [
        (batch_id, *row) for batch_id, batch in enumerate(batches) for row in batch
    ]
    start = at("2024-03-10 04:00:00") - timedelta(hours=len(entries))
    rows = [(i, *entry, start + timedelta(hours=i)) for i, entry in enumerate(entries)]
    return rows + rows[:3] + rows[-2:]


def _build_score_requests() -> list[tuple]:
    amounts = [
        "5000",
        "5000.0",
        "5e3",
        "-1",
        '"+5000.00"',
        str(2**63 - 1),
        str(-(2**63)),
        "-0",
    ]
    amounts += [
        str(2**63),
        "1e19",
        "5000.5",
        "55e-1",
        '"5e3"',
        '" 1"',
        '""',
        "true",
        "null",
        "[1]",
    ]
    amounts += ["9007199254740993.0", "5000.0000000000000001", "1e999"]
    amounts += [
        "1e-400",
        f"5000.{'0' * 39}1",
        f"5000.{'0' * 40}",
        "-0.0e99",
        "0.005E+3",
        "50e-1",
    ]
    amounts += [
        f"{sign}9.22337203685477580{digit}e18" for sign in ("", "-") for digit in "789"
    ]
    valid_record = (
        '{"user_id": "C001", "income": 5000, "loan_amt": 1, "memo": {"income": "x"}}'
    )
    bodies = [
        f'[{valid_record}, {{"user_id": "", "income": {amount}, "loan_amt": 1}}]'
        for amount in amounts
    ]
    bodies += [
        None,
        "[]",
        valid_record,
        f"[{valid_record}",
        f"[{valid_record}, null]",
        f"[\n{valid_record},\n{valid_record}\n]",
    ]
    bodies += [
        '[{"user_id": 7, "income": 1, "loan_amt": 1}]',
        '[{"user_id": "a", "income": 1}]',
    ]
    return [(index, LANDED_AT, body) for index, body in enumerate(bodies)]


def _build_score_updates() -> list[tuple]:
    updates = [
        ("C003", 700, "B", "2024-03-10 00:00:00"),
        ("C003", 710, "B", "2024-03-10 00:00:00"),
        ("C003", 710, "B", "2024-03-10 02:00:00"),
        ("C003", 710, "b", "2024-03-10 04:00:00.000001"),
        ("C003", 500, "C", "2024-02-01 00:00:00"),
        ("C002", 991, "A", "2024-03-09 23:00:01.999"),
        ("C006", 650, "B", "2022-06-01 00:00:00"),
        ("C006", None, None, "2024-03-01 00:00:00"),
        ("C007", -50, None, "2024-03-01 00:00:00"),
        ("C001 ", 800, "", "2024-03-01 00:00:00"),
        (MAX_LENGTH_TEXT, 599, "C", "2024-03-01 00:00:00"),
        *[
            (user_id, 600, "B", "2024-03-01 00:00:00")
            for user_id in (None, OVERLENGTH_TEXT, "C004 ", " ")
        ],
    ]
    return [(index, *row[:3], at(row[3])) for index, row in enumerate(updates)]


def _build_loan_outcomes() -> list[tuple]:
    user_ids = ["C003", "C004", "C006", MAX_LENGTH_TEXT, "", "C001", "unknown", None]
    loans = []
    for i, user_id in enumerate(user_ids * 6):
        amounts = 1000 + 977 * i % 9000, 500 + 313 * i % 4000
        loans.append((user_id, date(2023, 1 + i % 12, 1), *amounts, int(i % 3 == 0)))
    loans += [("C003", None, 1, 1, 1), ("C003", date(2023, 10, 1), 0, 5, 0)]
    loans += [
        ("C004", date(2023, 10, 1), 1, 2**31 - 1, outcome) for outcome in (None, 2)
    ]
    return [(index, *loan) for index, loan in enumerate(loans)]


EDGE_CASE_ROWS = {
    "sensor_logs": _build_sensor_logs(),
    "sensor_readings": _build_sensor_readings(),
    "sensor_files": _build_sensor_files(),
    "load_files": _build_load_files(),
    "customers": _build_customers(),
    "applicants": _build_applicants(),
    "score_requests": _build_score_requests(),
    "score_updates": _build_score_updates(),
    "loan_outcomes": _build_loan_outcomes(),
}


class IncrementalFileSource:
    """File source that appends one Parquet file to an input table per `deliver` call."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        for table_name in INPUT_TABLES:
            Path(folder, f"{table_name}.parquet").mkdir(parents=True)

    def deliver(self, table_name, rows):
        target_path = Path(
            self.folder, f"{table_name}.parquet", f"{next(self.numbers)}.parquet"
        )
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_path = target_path.with_name(f"_{target_path.name}")
        pq.write_table(make_arrow_table(rows, INPUT_TABLES[table_name]), temp_path)
        return temp_path.rename(target_path)

    def deliver_third(self, table_name, batch_index):
        shuffled = random.Random(table_name).sample(
            EDGE_CASE_ROWS[table_name], len(EDGE_CASE_ROWS[table_name])
        )
        self.deliver(table_name, shuffled[batch_index::3])

    def stream(self, table_name):
        return stream_input(self.spark, str(self.folder), table_name)
