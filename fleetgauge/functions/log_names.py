"""Classify device logs by file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.schema import COVERAGE, LOCATION, PRESENCE

UNDEFINED = "undefined"

# Device log names contain LOG_FILE_MARKER (case-sensitive) but not SESSION_LOG_MARKER (case-insensitive).
LOG_FILE_MARKER = ".csv"
SESSION_LOG_MARKER = "gprs_session"

# Keywords in the lowercased file name -> stream. The first rule whose keywords all match applies.
STREAM_RULES = (
    (("presence",), PRESENCE),
    (("inventory", "imei"), "imei"),
    (("inventory", "imsi"), "imsi"),
    (("inventory", "manufacturer"), "manufacturer"),
    (("inventory", "icc"), "icc"),
    (("inventory", "firmware"), "firmware"),
    (("inventory",), UNDEFINED),
    (("status",), COVERAGE),
    (("location",), LOCATION),
)


def is_device_log(file_name: str) -> Column:
    """Check whether the file should be ingested: a top-level CSV in the landing directory, excluding session logs."""
    return F.expr(
        f"contains({file_name}, '{LOG_FILE_MARKER}') AND NOT contains({file_name}, '/')"
        f" AND NOT contains(lower({file_name}), '{SESSION_LOG_MARKER}')"
    )


def infer_stream(file_name: str) -> Column:
    """Infer the stream from the file name, defaulting to ``undefined``."""
    when_clauses = []
    for keywords, stream in STREAM_RULES:
        condition = " AND ".join(
            f"contains(lower({file_name}), '{keyword}')" for keyword in keywords
        )
        when_clauses.append(f"WHEN {condition} THEN '{stream}'")
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE '{UNDEFINED}' END")
