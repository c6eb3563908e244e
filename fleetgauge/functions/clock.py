"""Epoch timestamp expressions. Integer arithmetic keeps them independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.periods import DAY, HOUR, MINUTE, validate_duration
from fleetgauge.schema import CALENDAR_FIELDS

# Inclusive bounds in epoch milliseconds, from the start of 1900 to the end of 9999.
CALENDAR_RANGE = (-2_208_988_800_000, 253_402_300_799_999)
# How far a valid event time may lead or lag the ingestion time.
MAX_LEAD, MAX_DELAY = HOUR, 30 * DAY


def floor_to_interval(epoch: str, interval_ms: int) -> Column:
    """Round the epoch down to a multiple of ``interval_ms``, returning null on 64-bit overflow."""
    return F.expr(
        f"try_subtract({epoch}, pmod({epoch}, {validate_duration(interval_ms)}L))"
    )


def interval_index(epoch: str, interval_ms: int) -> Column:
    """Return ``floor(epoch / interval_ms)``, exact for every 64-bit epoch."""
    return F.expr(_interval_index_sql(epoch, validate_duration(interval_ms)))


def _interval_index_sql(epoch: str, interval_ms: int) -> str:
    return f"({epoch} DIV {interval_ms}L - IF({epoch} % {interval_ms}L < 0, 1, 0))"


def now_ms() -> Column:
    """Return the query start time in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


def clock_fault(epoch: str, ingested_at: str) -> Column:
    """Classify an event timestamp against its ingestion time, returning null if it is plausible.

    The error types are ``missing``, ``seconds`` (wrong unit), ``ahead``, ``reset`` (within a year
    of the Unix epoch, as after a clock reset) and otherwise ``behind``.
    """
    within_tolerance = f"BETWEEN -{MAX_LEAD} AND {MAX_DELAY}"
    return F.expr(f"""CASE
        WHEN {epoch} IS NULL THEN 'missing'
        WHEN double({ingested_at}) - {epoch} {within_tolerance} THEN NULL
        WHEN {ingested_at} - 1000D * {epoch} {within_tolerance} THEN 'seconds'
        WHEN {epoch} > {ingested_at} THEN 'ahead'
        WHEN {epoch} BETWEEN -{365 * DAY} AND {365 * DAY} THEN 'reset'
        ELSE 'behind' END""")


def blank_date(epoch: str) -> Column:
    """Build a date struct in the loader's format: the epoch, with every calendar field set to 0."""
    return _build_date_struct(epoch, dict.fromkeys(CALENDAR_FIELDS, "0"))


def calendar_date(epoch: str) -> Column:
    """Build a date struct with ISO calendar fields in UTC, which are null outside the years 1900 to 9999.

    Weeks of the month start on Monday, and week 1 contains the first day of the month.
    """
    date_sql = f"date_from_unix_date(CAST({_interval_index_sql(epoch, DAY)} AS INT))"
    field_exprs = {
        "year": f"year({date_sql})",
        "month": f"month({date_sql})",
        "day": f"dayofmonth({date_sql})",
        "weekday": f"weekday({date_sql}) + 1",
        "yearday": f"dayofyear({date_sql})",
        "yearweek": f"weekofyear({date_sql})",
        "monthweek": f"(dayofmonth({date_sql}) - weekday({date_sql}) + 12) DIV 7",
        "dstoffset": "0",
        "hour": f"pmod({epoch}, {DAY}) DIV {HOUR}",
        "minute": f"pmod({epoch}, {HOUR}) DIV {MINUTE}",
        "second": f"pmod({epoch}, {MINUTE}) DIV 1000",
    }
    min_epoch, max_epoch = CALENDAR_RANGE
    in_range = f"{epoch} BETWEEN {min_epoch} AND {max_epoch}"
    return _build_date_struct(
        epoch,
        {name: f"IF({in_range}, {expr}, NULL)" for name, expr in field_exprs.items()},
    )


def _build_date_struct(epoch: str, field_exprs: dict[str, str]) -> Column:
    calendar_sql = ", ".join(
        f"CAST({field_exprs[name]} AS DOUBLE) AS `{name}`" for name in CALENDAR_FIELDS
    )
    return F.expr(f"struct({epoch} AS epoch, {calendar_sql})")
