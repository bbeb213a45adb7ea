"""Schemas for the input tables and the typed tables that the jobs maintain."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending ``columns`` to ``base``. An existing column keeps its position with the new type."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FANS = schema_of(
    fan_id=LONG,
    tenure_years=INT,
    plan_tier=STRING,
    baseline_engagement=DOUBLE,
    is_planted_churn=BOOLEAN,
    decline_start_week=DOUBLE,
)
SIGNALS = schema_of(
    fan_id=LONG,
    week=INT,
    attendance_signal=DOUBLE,
    digital_signal=DOUBLE,
    purchase_signal=DOUBLE,
    arrived_at=TIMESTAMP,
)
SNAPSHOTS = schema_of(
    fan_id=LONG, week=INT, engagement_score=DOUBLE, tier=STRING, at_risk=BOOLEAN
)
METRICS = schema_of(
    subject_id=LONG,
    week_start_date=DATE,
    source=STRING,
    metric_name=STRING,
    value=DOUBLE,
)

# Input schemas by table name. Upstream systems store flags as 0/1, and all timestamps are in UTC.
INPUTS = {
    "fans": schema_of(FANS, is_planted_churn=INT),
    "fan_signals": SIGNALS,
    "stored_snapshots": schema_of(SNAPSHOTS, at_risk=INT),
    "fan_batches": schema_of(
        FANS, is_planted_churn=INT, row_id=LONG, batch_id=LONG, sent_at=TIMESTAMP
    ),
    "export_files": schema_of(
        file_id=LONG, folder=STRING, file_name=STRING, file_text=STRING
    ),
    "feed_payloads": schema_of(
        payload_id=LONG,
        subject_id=LONG,
        week_start_date=DATE,
        source=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        payload=STRING,
    ),
    "feed_readings": schema_of(
        subject_id=LONG,
        source=STRING,
        observed_at=TIMESTAMP,
        reading=LONG,
        is_partial=BOOLEAN,
        arrived_at=TIMESTAMP,
    ),
    "metric_log": METRICS,
    "season_weeks": schema_of(week=LONG, week_start_date=DATE, closes_at=TIMESTAMP),
    "renewals": schema_of(
        fan_id=LONG,
        season=INT,
        plan_tier=STRING,
        price_paid=DOUBLE,
        tier=STRING,
        at_risk=INT,
        renewed=BOOLEAN,
    ),
}
