"""Build small tables for tests. All devices, identifiers and malformed lines are synthetic."""

import json
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetgauge import schema
from fleetgauge.periods import DAY, HOUR, MINUTE
from fleetgauge.queries.dataset import FIRST_RUN_AT, PERIOD, PRESETS, WINDOW_LOWER_BOUND

TABLE_SCHEMAS = {
    "datapoints": schema.DATAPOINT_SCHEMA,
    "log_lines": schema.LOG_LINE_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "past_analytics": schema.ANALYTIC_SCHEMA,
    "device_checks": schema.DEVICE_CHECK_SCHEMA,
}


def make_datapoint(point_id, epoch, value, stream="coverage", device="a", **overrides):
    """Build a datapoint dict. ``stored_ms`` defaults to ``epoch``, or 0 if ``epoch`` is None."""
    return {
        "point_id": point_id,
        "feed_id": None,
        "datastream_id": stream,
        "device_id": device,
        "organization_id": "org",
        "channel_id": "ch",
        "date": {"epoch": epoch, **dict.fromkeys(schema.CALENDAR_FIELDS, 0.0)},
        "from_date": None,
        "value": value,
        "stored_ms": epoch or 0,
        **overrides,
    }


def make_df(spark, rows, table_schema=schema.DATAPOINT_SCHEMA):
    """Create a DataFrame from a list of dicts."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), table_schema
    )


def write_rows(path, rows, table_schema=schema.DATAPOINT_SCHEMA):
    """Write dicts to one Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), path)
    return str(path)


def write_files(folder, files):
    """Write text files from a mapping of file name to lines, and return the folder's path."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def write_tables(folder, **tables):
    """Write the Parquet tables that the built-in queries read. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "7",
    "7.0",
    'a"b\\',
    "two\nlines",
    "(x,{y})",
    "é",
    "e\u0301",
    "\uffff",
    "📶",
]
_VALUES_BY_STREAM = {
    "coverage": [
        "-100",
        "-100.5",
        "-111",
        "-120.25",
        " -93 ",
        "-93.0",
        "-9.3e1",
        "-71.",
        "+.5",
        "9.0",
        "10.0",
    ]
    * 3
    + ["NaN", "1e999", "-88,5", "0x1p3", "1d", "\t-80", "-80\n", "", None],
    "presence": ["UP", "DOWN", "DOWN", "SLEEP"] * 3 + ["up", "DOWN ", "", None],
    "location": [
        f"{lat_step / 64},{lon_step / 64}"
        for lat_step in (-1, 0, 1, 4)
        for lon_step in (-2, -1, 0, 3)
    ]
    + [" 90 , 180 ", "-90,-180", "90.1,0", "1,2,3", "no fix", None],
    **dict.fromkeys(
        schema.IDENTIFIER_STREAMS, [*map(str, range(40)), "07", "000", "", None]
    ),
}


def make_edge_case_tables(seed):
    """Generate tables for a small fleet with many nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    datapoints = _make_edge_case_datapoints(rng)
    return {
        "datapoints": datapoints,
        "log_lines": _make_edge_case_logs(rng, datapoints),
        "export_lines": _make_edge_case_export(rng, datapoints),
        "past_analytics": _make_edge_case_analytics(rng, datapoints),
        "device_checks": [
            {"device_id": device_id, "faulty": faulty}
            for device_id, faulty in [("a", True), ("b", False), ("", None)]
        ],
    }


def _make_edge_case_datapoints(rng):
    boundaries = [
        PERIOD.first,
        PERIOD.last,
        WINDOW_LOWER_BOUND,
        FIRST_RUN_AT,
        *PRESETS.values(),
        0,
        -DAY,
        PERIOD.last + 900 * DAY,
    ]
    epochs = [boundary + offset for boundary in boundaries for offset in (-1, 0, 1)] + [
        None
    ] * 4
    epochs += [
        FIRST_RUN_AT + step * 15 * MINUTE + offset
        for step in range(-30, 30)
        for offset in (0, 0, 1)
    ]
    epochs += [rng.randint(PERIOD.first, PERIOD.last) for _ in range(60)]
    streams = (
        ["coverage"] * 8
        + ["presence"] * 5
        + ["location"] * 2
        + [*schema.INVENTORY_STREAMS, "battery"]
    )
    rows = []
    for point_id in rng.sample(range(-5000, 5000), 3000):
        stream = rng.choice([*streams, "Coverage", None])
        epoch = rng.choice(epochs)
        row = make_datapoint(
            point_id,
            epoch,
            rng.choice(_VALUES_BY_STREAM.get(stream, _EDGE_CASE_TEXTS)),
            stream,
            rng.choice(
                ["a"] * 8
                + ["b", "b", "c", "A", "a ", "é", "", None, f"rare{rng.randrange(60)}"]
            ),
            organization_id=rng.choice(["Test_organization"] * 6 + ["other", "", None]),
            channel_id=rng.choice(["ch"] * 6 + ["Ch", "", None]),
        )
        if rows and rng.random() < 0.15:
            row = {**rng.choice(rows), "point_id": point_id}
        if rng.random() < 0.02:
            row |= {"from_date": row["date"], "date": None, "feed_id": "feed"}
        arrival_ms = (epoch or 0) + rng.choice(
            [-5, 0, 5, HOUR, HOUR + 1, 3 * HOUR, 2 * DAY]
        )
        rows.append(
            {
                **row,
                "stored_ms": rng.choice(
                    [arrival_ms, arrival_ms, arrival_ms, FIRST_RUN_AT, PRESETS["day"]]
                ),
            }
        )
    stuck_readings = ["-93", "-93.0", " -9.3e1", "n/a"] * 3 + ["-80"] * 7 + ["-93"] * 8
    return rows + [
        make_datapoint(6000 + hour, PERIOD.first + hour * HOUR, value, device="ice")
        for hour, value in enumerate(stuck_readings)
    ]


def _make_edge_case_logs(rng, datapoints):
    file_prefixes = {
        "coverage": "STATUS",
        **{stream: f"{stream} inventory" for stream in schema.INVENTORY_STREAMS},
    }
    file_suffixes = [".csv"] * 6 + [
        "_ñ.csv.bak",
        ".CSV",
        "/x.csv",
        "_GPRS_session.csv",
        "_presence.csv",
        "_inventory.csv",
    ]
    lines = []
    for row in rng.choices(datapoints, k=600):
        stream, epoch = row["datastream_id"], (row["date"] or {}).get("epoch")
        timestamp = rng.choice(
            [epoch] * 12 + [f"+{epoch}", f" {epoch}", "1.0", "", "١٢", 2**63 - 1, 2**63]
        )
        payload = "|".join(
            [row["value"] or "", *["x"] * (stream == "manufacturer"), str(timestamp)]
        )
        ignored_fields = ["x"] * (3 if stream == "presence" else 2)
        line = ";".join(
            [row["channel_id"] or "", row["device_id"] or "", *ignored_fields, payload]
        )
        line = rng.choice(
            [line] * 8
            + [line[: rng.randrange(len(line))], f"{line};more", f'"{line}"', ""]
        )
        file_name = f"{file_prefixes.get(stream, stream)}{rng.choice(file_suffixes)}"
        lines.append(
            {
                "file_name": file_name,
                "landed_ms": FIRST_RUN_AT - len(file_name) % 2 - len(line) % 3,
                "line": line,
            }
        )
    return lines


def _make_edge_case_export(rng, datapoints):
    def randomize_encoding(number):
        return rng.choice(
            [number] * 4
            + [{"$numberLong": str(number)}] * 4
            + [str(number), "soon", [number]]
        )

    lines = []
    for row in rng.choices(datapoints, k=600):
        document = {
            field: row[column]
            for column, field in schema.DOCUMENT_FIELDS.items()
            if rng.random() < 0.97
        }
        document["_id"] = randomize_encoding(
            row["point_id"] + rng.choice([0] * 9 + [20_000])
        )
        if document.get("date"):
            document["date"] = {
                **row["date"],
                "epoch": randomize_encoding(row["date"]["epoch"]),
            }
        if rng.random() < 0.15:
            document["value"] = rng.choice([-93.0, -100, True, "changed"])
        line = json.dumps(document, ensure_ascii=rng.random() < 0.5)
        line = rng.choice(
            [line] * 30
            + [line[:-1], f"{line} x", f"(1,{line})", f"[{line}]", "null", ""]
        )
        lines.append(
            {
                "file_name": rng.choice(["day/part-0", "day/part-1", "retry/part-0"]),
                "line": line,
            }
        )
    return lines


def _make_edge_case_analytics(rng, datapoints):
    def sample_statistic(typical_value):
        return rng.choice([typical_value] * 8 + [None, float("nan"), float("inf"), 0.0])

    documents = []
    for analytic_id, row in enumerate(
        rng.choices([row for row in datapoints if row["datastream_id"]], k=500)
    ):
        stats = {
            "count": rng.choice([None, 0, 1, 5, 40]),
            "avg": sample_statistic(rng.uniform(-110, -60)),
        }
        stats |= {
            "stddev": sample_statistic(rng.uniform(1, 9)),
            "max": sample_statistic(-50.0),
            "min": sample_statistic(-130.0),
        }
        names = rng.choices(
            _VALUES_BY_STREAM.get(row["datastream_id"], _EDGE_CASE_TEXTS),
            k=rng.randrange(5),
        )
        entries = [
            {"name": name, "count": rng.choice([None, -1, 0, 1, 2, 9])}
            for name in names
        ]
        documents.append(
            {
                **{key: row[key] for key in schema.SERIES_KEYS},
                "device_id": rng.choice([row["device_id"]] * 9 + ["retired"]),
                "analytic_id": analytic_id,
                "period_end_ms": rng.randrange(3) * 7 * DAY,
                "stats": rng.choice([stats] * 9 + [None]),
                "accumulators": rng.choice([entries] * 8 + [[*entries, None], None]),
            }
        )
    return documents
