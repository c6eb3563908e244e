"""The data model: keys, stream names and the declared schema of every table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CHANNEL_KEYS = ("organization_id", "channel_id")
DEVICE_KEYS = (*CHANNEL_KEYS, "device_id")
SERIES_KEYS = (*DEVICE_KEYS, "datastream_id")
# Deduplication key: datapoints that match on these columns are duplicates.
IDENTITY = (*SERIES_KEYS, "date_epoch", "value")

COVERAGE = "coverage"
PRESENCE = "presence"
LOCATION = "location"
CONTINUOUS_STREAMS = (COVERAGE,)
# Streams included in the keyed analytics.
KNOWN_STREAMS = (COVERAGE, "manufacturer", PRESENCE, "imei", LOCATION, "imsi", "icc")
IDENTIFIER_STREAMS = ("imei", "imsi", "icc")
INVENTORY_STREAMS = (*IDENTIFIER_STREAMS, "manufacturer", "firmware")

# Fields that follow the epoch in a date struct.
CALENDAR_FIELDS = (
    "year",
    "month",
    "day",
    "weekday",
    "yearday",
    "yearweek",
    "monthweek",
    "dstoffset",
    "hour",
    "minute",
    "second",
)

# Store column -> field name in a JSON document.
DOCUMENT_FIELDS = {
    "point_id": "_id",
    "feed_id": "feedId",
    "datastream_id": "datastreamId",
    "device_id": "deviceId",
    "organization_id": "organizationId",
    "channel_id": "channelId",
    "date": "date",
    "from_date": "from",
    "value": "value",
}
ANALYTIC_FIELDS = {
    "analytic_id": "_id",
    "period_end_ms": "periodEnd",
    **{key: DOCUMENT_FIELDS[key] for key in SERIES_KEYS},
}

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


DATE_SCHEMA = build_schema(epoch=BIGINT, **dict.fromkeys(CALENDAR_FIELDS, DOUBLE))
DATAPOINT_SCHEMA = build_schema(
    point_id=BIGINT,
    feed_id=STRING,
    datastream_id=STRING,
    device_id=STRING,
    organization_id=STRING,
    channel_id=STRING,
    date=DATE_SCHEMA,
    from_date=DATE_SCHEMA,
    value=STRING,
    stored_ms=BIGINT,
)
LOADED_DATAPOINT_SCHEMA = build_schema(DATAPOINT_SCHEMA, file_name=STRING)
DOCUMENT_SCHEMA = build_schema(
    **{
        field: DATAPOINT_SCHEMA[column].dataType
        for column, field in DOCUMENT_FIELDS.items()
    }
)
# Spark parses every nested JSON field in a schema, so readers that don't need calendar fields use this pruned schema.
BRIEF_DOCUMENT_SCHEMA = build_schema(
    **{
        field.name: DATE_SCHEMA[:1] if field.dataType == DATE_SCHEMA else field.dataType
        for field in DOCUMENT_SCHEMA
    }
)

LOG_LINE_SCHEMA = build_schema(file_name=STRING, landed_ms=BIGINT, line=STRING)
EXPORT_LINE_SCHEMA = build_schema(file_name=STRING, line=STRING)
REJECTED_LINE_SCHEMA = build_schema(file_name=STRING, line=STRING, reason=STRING)
REJECTED_EXPORT_LINE_SCHEMA = build_schema(REJECTED_LINE_SCHEMA, copies=BIGINT)
DEVICE_CHECK_SCHEMA = build_schema(device_id=STRING, faulty=BOOLEAN)

SERIES_KEY_SCHEMA = build_schema(**dict.fromkeys(SERIES_KEYS, STRING))
STATS_SCHEMA = build_schema(
    count=BIGINT, avg=DOUBLE, stddev=DOUBLE, max=DOUBLE, min=DOUBLE
)
ACCUMULATORS_TYPE = ArrayType(build_schema(name=STRING, count=BIGINT))
SERIES_ANALYTIC_SCHEMA = build_schema(
    SERIES_KEY_SCHEMA, stats=STATS_SCHEMA, accumulators=ACCUMULATORS_TYPE
)
ANALYTIC_SCHEMA = build_schema(
    build_schema(analytic_id=BIGINT, period_end_ms=BIGINT), SERIES_ANALYTIC_SCHEMA
)
KEYED_ANALYTIC_SCHEMA = build_schema(
    _id=SERIES_KEY_SCHEMA,
    count=BIGINT,
    avg=DOUBLE,
    max=DOUBLE,
    min=DOUBLE,
    accumulators=ACCUMULATORS_TYPE,
    run=INT,
)
