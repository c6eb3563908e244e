"""Parse device log lines into datapoints.

The line format is ``channel;device;x;x;value|epoch``, without quoting. Presence logs have an extra
ignored field before the payload, and manufacturer logs have an ignored payload part before the epoch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import blank_date, now_ms
from fleetgauge.functions.log_names import UNDEFINED, is_device_log, infer_stream
from fleetgauge.functions.numbers import is_decimal, to_integer
from fleetgauge.operators.rows import with_columns, with_columns_once, summarize
from fleetgauge.schema import COVERAGE, DATE_SCHEMA, PRESENCE, REJECTED_LINE_SCHEMA

# Logs don't identify their organization, so this one is used unless the caller specifies another.
DEFAULT_ORGANIZATION = "Test_organization"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse device log lines into columns, setting a rejection ``reason`` on invalid lines."""
    with_fields = with_columns(
        lines.filter(is_device_log("file_name")),
        datastream_id=infer_stream("file_name"),
        fields="split(line, ';', 7)",
    )
    with_payload = with_columns(
        with_fields, payload=f"get(fields, IF(datastream_id = '{PRESENCE}', 5, 4))"
    )
    with_payload_parts = with_columns(with_payload, pieces=r"split(payload, r'\|', 4)")
    parsed = with_columns_once(
        with_payload_parts,
        channel_id="get(fields, 0)",
        device_id="get(fields, 1)",
        has_payload="coalesce(payload, '') != ''",
        is_defined=f"datastream_id != '{UNDEFINED}'",
        is_numeric=f"datastream_id = '{COVERAGE}'",
        value="get(pieces, 0)",
        date_epoch=to_integer(
            F.expr("get(pieces, IF(datastream_id = 'manufacturer', 2, 1))")
        ),
    )
    reason = (
        F.when(~F.col("is_defined"), "undefined_stream")
        .when(~F.col("has_payload"), "missing_payload")
        .when(F.isnull("date_epoch"), "bad_epoch")
        .when(F.col("is_numeric") & ~is_decimal("value"), "bad_value")
    )
    columns = (
        "file_name",
        "line",
        "channel_id",
        "device_id",
        "datastream_id",
        "date_epoch",
        "value",
    )
    return parsed.select(*columns, reason.alias("reason"))


def select_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter("reason IS NULL").drop("line", "reason")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their file name and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(*REJECTED_LINE_SCHEMA.names)


def as_datapoints(accepted: DataFrame, organization: str) -> DataFrame:
    """Add the remaining datapoint columns to accepted lines, except the surrogate key, which the store assigns."""
    return with_columns(
        accepted,
        feed_id="CAST(NULL AS STRING)",
        organization_id=F.lit(organization),
        date=blank_date("date_epoch"),
        from_date=F.lit(None).cast(DATE_SCHEMA),
        stored_ms=now_ms(),
    ).drop("date_epoch")


def file_census(lines: DataFrame) -> DataFrame:
    """Summarize each file: whether the loader selects it, its inferred stream and its line count."""
    is_selected = is_device_log("file_name")
    return summarize(lines, ["file_name"], lines="count(*)").select(
        "file_name",
        is_selected.alias("selected"),
        F.when(is_selected, infer_stream("file_name")).alias("datastream_id"),
        "lines",
    )
