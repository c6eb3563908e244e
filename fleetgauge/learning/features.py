"""Build numeric per-device features from telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import geo
from fleetgauge.functions.numbers import to_decimal
from fleetgauge.operators.datapoints import BY_DEVICE, DOWN, UP, WEAK_DBM
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, HOUR, Period
from fleetgauge.schema import COVERAGE, IDENTIFIER_STREAMS, LOCATION, PRESENCE
from fleetgauge.session import reliable_checkpoint

# A modem's measurable range, in dBm. Values outside it, such as 99, are status codes.
VALID_DBM_RANGE = (-150, -20)

# Feature name -> SQL aggregate over a device's datapoints; null if the device has no relevant data.
HEALTH_FEATURES = {
    "coverage_level": "avg(signal)",
    "coverage_spread": "stddev_samp(signal)",
    # The ridge term shrinks the slope for devices with few or closely spaced readings.
    "coverage_slope": "regr_sxy(signal, days) / (regr_sxx(signal, days) + 50)",
    "weak_share": f"avg(int(signal < {WEAK_DBM}))",
    "down_share": f"avg(int(state = '{DOWN}'))",
    "late_share": f"avg(int(try_subtract(stored_ms, date.epoch) > {HOUR}))",
    "activity": "log1p(count(*))",
}
BEHAVIOUR_FEATURES = {
    **HEALTH_FEATURES,
    "other_state_share": f"avg(int(state NOT IN ('{UP}', '{DOWN}')))",
    "unusable_coverage_share": f"avg(IF(datastream_id = '{COVERAGE}', int(signal IS NULL), NULL))",
    "wrong_clock_share": "avg(int(days IS NULL))",
    "silent_days": "-max(days)",
    "roaming": "log1p(100 * sqrt(var_pop(lat) + var_pop(lon)))",
    "battery_level": "avg(IF(datastream_id = 'battery' AND number BETWEEN 0 AND 100, number, NULL))",
    "diagnostic_share": "avg(int(datastream_id <=> 'diagnostic'))",
    "changed_identifiers": " + ".join(
        f"int(NOT min({name}) <=> max({name}))" for name in IDENTIFIER_STREAMS
    ),
}
# Streams whose latest value is encoded by its inverse frequency across devices.
EQUIPMENT_STREAMS = ("manufacturer", "firmware")


def valid_signal_sql(reading: str) -> str:
    """Return SQL that replaces readings outside ``VALID_DBM_RANGE`` with null."""
    return f"IF({reading} BETWEEN {VALID_DBM_RANGE[0]} AND {VALID_DBM_RANGE[1]}, {reading}, NULL)"


def encode_time_of_day(epoch: str) -> dict[str, str]:
    """Return SQL expressions that cyclically encode the time of day as ``sine`` and ``cosine``."""
    angle = f"2 * pi() * pmod({epoch}, {DAY}) / {DAY}"
    return {"sine": f"sin({angle})", "cosine": f"cos({angle})"}


def build_device_features(
    datapoints: DataFrame, period: Period, agg_exprs: dict[str, str]
) -> DataFrame:
    """Aggregate features per device in a single scan. Timestamps outside ``period`` count as clock errors."""
    is_position = (F.col("datastream_id") == LOCATION) & geo.is_valid_position("value")
    parsed_df = with_columns(
        datapoints.filter("device_id IS NOT NULL"),
        number=F.when(
            F.col("datastream_id").isin(COVERAGE, "battery"), to_decimal("value")
        ),
        is_position=is_position,
    )
    typed_df = with_columns(
        parsed_df,
        signal=f"IF(datastream_id = '{COVERAGE}', {valid_signal_sql('number')}, NULL)",
        state=f"IF(datastream_id = '{PRESENCE}', value, NULL)",
        lat=F.when(F.col("is_position"), geo.parse_latitude("value")),
        lon=F.when(F.col("is_position"), geo.parse_longitude("value")),
        days=f"IF(date.epoch BETWEEN {period.first}L AND {period.last}L, (date.epoch - {period.last}L) / {DAY}, NULL)",
        **{
            stream: f"IF(datastream_id = '{stream}' AND value != '', xxhash64(value), NULL)"
            for stream in IDENTIFIER_STREAMS
        },
    )
    return summarize(typed_df, BY_DEVICE, **agg_exprs)


def build_behaviour_features(datapoints: DataFrame, period: Period) -> DataFrame:
    """Build per-device ``BEHAVIOUR_FEATURES``, plus fleet-wide rarity by manufacturer and (manufacturer, firmware)."""
    latest_exprs = {
        stream: f"max_by(xxhash64(value), IF(datastream_id = '{stream}' AND value != '', point_id, NULL))"
        for stream in EQUIPMENT_STREAMS
    }
    devices_df = features_df = reliable_checkpoint(
        build_device_features(datapoints, period, BEHAVIOUR_FEATURES | latest_exprs)
    )
    device_count = devices_df.count()
    for num_keys, stream in enumerate(EQUIPMENT_STREAMS, 1):
        join_keys = EQUIPMENT_STREAMS[:num_keys]
        rarity_df = summarize(
            devices_df.filter(f"{stream} IS NOT NULL"),
            join_keys,
            **{f"{stream}_rarity": f"ln({device_count} / count(*))"},
        )
        features_df = skew_aware_join(
            features_df, rarity_df, join_keys, spread_by="device_id", how="left"
        )
    return features_df.drop(*EQUIPMENT_STREAMS)
