"""Explicit schemas for the warehouse tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()

# Columns of the personnel view other than the officer code, in table order.
ATTRIBUTES = (
    "officer_type",
    "prefix_name_th",
    "first_name_th",
    "middle_name_th",
    "last_name_th",
    "prefix_name_en",
    "first_name_en",
    "middle_name_en",
    "last_name_en",
    "officer_status_code",
    "officer_status_desc",
    "active_flag",
    "idcard",
    "campus_code",
    "campus_name_th",
    "campus_name_en",
    "faculty_code",
    "faculty_name_th",
    "faculty_name_en",
    "department_code",
    "department_name_th",
    "department_name_en",
    "project_code",
    "project_name_th",
    "project_name_en",
    "login_account",
)

# Daily metric columns, in table order. The feed and the daily table use the same names.
COUNTERS = (
    "new_case",
    "total_case",
    "new_case_excludeabroad",
    "total_case_excludeabroad",
    "new_death",
    "total_death",
    "new_recovered",
    "total_recovered",
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def _attribute_types(officer_type: DataType) -> dict[str, DataType]:
    return dict.fromkeys(ATTRIBUTES, TEXT) | {"officer_type": officer_type}


HR_EXTRACTS = build_schema(snapshot_date=DATE, run_ts=TIMESTAMP, extract_status=TEXT)
HR_SOURCE = build_schema(
    row_seq=BIGINT, snapshot_date=DATE, officer_code=TEXT, **_attribute_types(INT)
)
ADVISOR_SOURCE = build_schema(snapshot_date=DATE, officer_code=TEXT, advisor_id=TEXT)
PERSONNEL_STAGE = build_schema(
    officer_code=TEXT, **_attribute_types(SMALLINT), advisor_id=TEXT
)
PERSONNEL_MASTER = build_schema(
    PERSONNEL_STAGE,
    created_dt=TIMESTAMP,
    updated_dt=TIMESTAMP,
    data_updated_dt=TIMESTAMP,
    record_status=TEXT,
)
FEED_SOURCES = build_schema(source_id=BIGINT, url=TEXT, region_code=TEXT)
FEED_PAYLOADS = build_schema(
    payload_id=BIGINT,
    source_id=BIGINT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
DAILY_STATS = build_schema(
    id=BIGINT,
    source_id=BIGINT,
    txn_date=DATE,
    **dict.fromkeys(COUNTERS, INT),
    updated_dt=TIMESTAMP,
    data_updated_dt=TIMESTAMP,
)

TABLES = {
    "hr_extracts": HR_EXTRACTS,
    "hr_source": HR_SOURCE,
    "advisor_source": ADVISOR_SOURCE,
    "personnel_stage": PERSONNEL_STAGE,
    "personnel_master": PERSONNEL_MASTER,
    "feed_sources": FEED_SOURCES,
    "feed_payloads": FEED_PAYLOADS,
    "daily_stats": DAILY_STATS,
}
