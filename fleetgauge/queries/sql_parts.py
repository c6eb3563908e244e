"""DuckDB SQL fragments shared by the SQL equivalents of the queries."""

from fleetgauge.queries.dataset import PERIOD, PRESETS, WINDOW_LOWER_BOUND

CHANNEL_KEYS = "organization_id, channel_id"
DEVICE_KEYS = f"{CHANNEL_KEYS}, device_id"
SERIES_KEYS = f"{DEVICE_KEYS}, datastream_id"
DEDUP_KEYS = f"{SERIES_KEYS}, date_epoch, value"

IN_WINDOW = f"date_epoch > {WINDOW_LOWER_BOUND}"
IN_PERIOD = f"date_epoch BETWEEN {PERIOD.first} AND {PERIOD.last}"
SINCE_START = f"date_epoch > {PRESETS['complete']}"
IN_LAST_DAY = f"date_epoch > {PRESETS['day']}"
HAS_DEVICE_AND_EPOCH = "device_id IS NOT NULL AND date_epoch IS NOT NULL"
IS_KNOWN_STREAM = "datastream_id IN ('coverage', 'manufacturer', 'presence', 'imei', 'location', 'imsi', 'icc')"
IS_COVERAGE = "datastream_id = 'coverage'"


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, or yields null if it is invalid."""
    parsed = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def floor_epoch(epoch: str, interval: int) -> str:
    """Build SQL that rounds an epoch down to a multiple of ``interval``."""
    return f"({epoch} - ({epoch} % {interval} + {interval}) % {interval})"


def null_safe_join_condition(keys: str, left: str, right: str) -> str:
    """Build a null-safe equality condition on comma-separated join keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split(", ")
    )


def latest_per_timestamp(relation: str, condition: str, keys: str = "device_id") -> str:
    """Build a subquery that filters and deduplicates rows, keeping the highest point_id per key and epoch."""
    return f"""(
        SELECT * FROM {relation} WHERE {HAS_DEVICE_AND_EPOCH} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {keys}, date_epoch ORDER BY point_id DESC) = 1)"""


def documents(relation: str, count: str = "count(value)") -> str:
    """Build a query that returns each series' statistics or histogram as flat columns."""
    return f"""
    WITH taken AS (SELECT {SERIES_KEYS}, value, {number("value")} AS x FROM {relation})
    SELECT {SERIES_KEYS}, {count} AS count, avg(x) AS avg, stddev_samp(x) AS stddev,
        max(x) AS max, min(x) AS min, NULL AS accumulators
    FROM taken WHERE {IS_COVERAGE} GROUP BY {SERIES_KEYS}
    UNION ALL
    SELECT {SERIES_KEYS}, NULL, NULL, NULL, NULL, NULL,
        list(struct_pack(name := value, count := n) ORDER BY value NULLS FIRST)
    FROM (SELECT {SERIES_KEYS}, value, count(*) AS n FROM taken WHERE NOT {IS_COVERAGE} GROUP BY ALL)
    GROUP BY {SERIES_KEYS}"""


POINTS = f"""(
    SELECT *, date.epoch AS date_epoch, CASE WHEN {IS_COVERAGE} THEN {number("value")} END AS reading
    FROM datapoints)"""
READINGS = f"(SELECT * FROM {POINTS} WHERE reading IS NOT NULL)"
POSITIONS = f"""(
    SELECT *, {number("split_part(value, ',', 1)")} AS lat, {number("split_part(value, ',', 2)")} AS lon
    FROM {POINTS}
    WHERE datastream_id = 'location' AND len(string_split(value, ',')) = 2
        AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0))"""
DISTINCT_VALUES = (
    f"CASE WHEN NOT {IS_COVERAGE} THEN count(DISTINCT [value]) END AS distinct_values"
)
SUMMARY_AGGREGATES = f"count(*) AS points, avg(reading) AS avg, max(reading) AS max, min(reading) AS min, {DISTINCT_VALUES}"

WEEKLY_DOCUMENTS = f"""(
    SELECT *, count(*) OVER week AS versions FROM past_analytics
    WINDOW week AS (PARTITION BY {SERIES_KEYS}, period_end_ms) QUALIFY analytic_id = max(analytic_id) OVER week)"""
LATEST_DOCUMENTS = f"""(
    SELECT * FROM past_analytics
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS} ORDER BY period_end_ms DESC, analytic_id DESC) = 1)"""

LOG_FILES = """(
    SELECT *,
        file_name NOT LIKE '%/%' AND file_name LIKE '%.csv%' AND NOT contains(name, 'gprs_session') AS selected,
        CASE WHEN name LIKE '%presence%' THEN 'presence'
            WHEN name LIKE '%inventory%' THEN CASE
                WHEN name LIKE '%imei%' THEN 'imei'
                WHEN name LIKE '%imsi%' THEN 'imsi'
                WHEN name LIKE '%manufacturer%' THEN 'manufacturer'
                WHEN name LIKE '%icc%' THEN 'icc'
                WHEN name LIKE '%firmware%' THEN 'firmware'
                ELSE 'undefined' END
            WHEN name LIKE '%status%' THEN 'coverage'
            WHEN name LIKE '%location%' THEN 'location'
            ELSE 'undefined' END AS datastream_id
    FROM (SELECT *, lower(file_name) AS name FROM log_lines))"""
PARSED_LINES = f"""(
    SELECT *, CASE
        WHEN datastream_id = 'undefined' THEN 'undefined_stream'
        WHEN coalesce(payload, '') = '' THEN 'missing_payload'
        WHEN date_epoch IS NULL THEN 'bad_epoch'
        WHEN {IS_COVERAGE} AND reading IS NULL THEN 'bad_value' END AS reason
    FROM (
        SELECT *, 'Test_organization' AS organization_id,
            string_split(line, ';')[1] AS channel_id,
            string_split(line, ';')[2] AS device_id,
            string_split(line, ';')[if(datastream_id = 'presence', 6, 5)] AS payload,
            string_split(payload, '|')[1] AS value,
            string_split(payload, '|')[if(datastream_id = 'manufacturer', 3, 2)] AS stamp,
            CASE WHEN regexp_full_match(stamp, '[+-]?[0-9]+') THEN TRY_CAST(stamp AS BIGINT) END AS date_epoch,
            CASE WHEN {IS_COVERAGE} THEN {number("value")} END AS reading
        FROM {LOG_FILES} WHERE selected))"""
ACCEPTED_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE reason IS NULL)"


def _json_text(field: str) -> str:
    return rf"""CASE WHEN json_type(document, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN regexp_extract(line, '"{field}"\s*:\s*([-+.eE0-9]+)', 1)
        ELSE json_extract_string(document, '$.{field}') END"""


def _json_integer(path: str) -> str:
    plain_value = f"json_extract_string(document, '$.{path}')"
    number_long = f"""json_extract_string(document, '$.{path}."$numberLong"')"""
    return rf"""CASE
        WHEN regexp_full_match({number_long}, '[+-]?[0-9]+') THEN TRY_CAST({number_long} AS BIGINT)
        WHEN regexp_full_match({plain_value}, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trunc(TRY_CAST({plain_value} AS DECIMAL(38, 18))) AS BIGINT) END"""


DECODED_LINES = f"""(
    SELECT file_name, line, document,
        {_json_integer("_id")} AS point_id,
        {_json_text("organizationId")} AS organization_id,
        {_json_text("channelId")} AS channel_id,
        {_json_text("deviceId")} AS device_id,
        {_json_text("datastreamId")} AS datastream_id,
        {_json_integer("date.epoch")} AS date_epoch,
        {_json_text("value")} AS value
    FROM (
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line END AS document
        FROM export_lines))"""
