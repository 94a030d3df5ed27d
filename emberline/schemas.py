"""Explicit schemas. The library never infers a schema from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# Maximum lengths of the stored string columns, in Unicode code points.
MAX_ID_LENGTH = 50
MAX_GRADE_LENGTH = 10


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


RAW_READING = build_schema(
    sensor_id=TEXT, timestamp=TEXT, temperature=DOUBLE, status=TEXT
)
CLEAN_READING = build_schema(
    sensor_id=TEXT,
    timestamp=TIME,
    temperature=DOUBLE,
    status=TEXT,
    temperature_f=DOUBLE,
)
SENSOR_LOGS = build_schema(RAW_READING, ds=DATE)
SENSOR_READINGS = build_schema(
    id=LONG,
    sensor_id=TEXT,
    timestamp=TIME,
    temperature_c=FLOAT,
    temperature_f=FLOAT,
    created_at=TIME,
)
LANDED_FILES = build_schema(file_id=LONG, path=TEXT, landed_at=TIME, body=TEXT)

SCORE_REQUEST = build_schema(user_id=TEXT, income=INT, loan_amt=INT)
SCORE = build_schema(credit_score=INT, grade=TEXT)
CUSTOMERS = build_schema(SCORE_REQUEST, SCORE, created_at=TIME)
APPLICANTS = build_schema(
    application_id=LONG,
    batch_id=LONG,
    user_id=TEXT,
    income=TEXT,
    loan_amt=TEXT,
    submitted_at=TIME,
)
REQUEST_BODIES = build_schema(request_id=LONG, received_at=TIME, body=TEXT)
SCORE_UPDATES = build_schema(
    update_id=LONG, user_id=TEXT, credit_score=INT, grade=TEXT, scored_at=TIME
)
LOAN_OUTCOMES = build_schema(
    loan_id=LONG, user_id=TEXT, opened_on=DATE, income=INT, loan_amt=INT, defaulted=INT
)

INPUT_TABLES = {
    "sensor_logs": SENSOR_LOGS,
    "sensor_files": LANDED_FILES,
    "load_files": LANDED_FILES,
    "sensor_readings": SENSOR_READINGS,
    "customers": CUSTOMERS,
    "applicants": APPLICANTS,
    "score_requests": REQUEST_BODIES,
    "score_updates": SCORE_UPDATES,
    "loan_outcomes": LOAN_OUTCOMES,
}
