"""Serialize and deserialize datapoints as JSON lines."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetgauge.functions.json_text import count_fields, decode_datapoints
from fleetgauge.operators.rows import (
    with_columns,
    ensure_parallelism,
    summarize,
    expand_struct_once,
)
from fleetgauge.schema import (
    ANALYTIC_FIELDS,
    BIGINT,
    BOOLEAN,
    DOCUMENT_SCHEMA,
    DOCUMENT_FIELDS,
    SERIES_KEYS,
    STRING,
    build_schema,
)
from fleetgauge.session import reliable_checkpoint

KEEP_NULLS = {"ignoreNullFields": "false"}

_TEXT_COLUMNS = (*SERIES_KEYS, "value")
DECODED_LINE_SCHEMA = build_schema(
    corrupt=BOOLEAN,
    point_id=BIGINT,
    date_epoch=BIGINT,
    **dict.fromkeys(_TEXT_COLUMNS, STRING)
)
FIELD_COUNT_SCHEMA = build_schema(path=STRING, json_type=STRING, lines=BIGINT)


def to_documents(datapoints: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the datapoint columns under their document field names, followed by any ``extra_columns``."""
    return datapoints.select(*DOCUMENT_FIELDS, *extra_columns).withColumnsRenamed(
        DOCUMENT_FIELDS
    )


def with_field_names(analytics: DataFrame) -> DataFrame:
    """Rename the series keys of analytic documents, top-level or nested in ``_id``, to document field names."""
    if "_id" not in analytics.columns:
        return analytics.withColumnsRenamed(ANALYTIC_FIELDS)
    return with_columns(
        analytics,
        _id=F.struct(
            *(F.col("_id")[key].alias(DOCUMENT_FIELDS[key]) for key in SERIES_KEYS)
        ),
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Rename fields read by a document database connector to the store's column names."""
    return documents.withColumnsRenamed(
        {field: column for column, field in DOCUMENT_FIELDS.items()}
    )


def to_pairs(datapoints: DataFrame) -> DataFrame:
    """Serialize each datapoint as a ``(key,document)`` text line."""
    document = F.to_json(F.struct("*"), KEEP_NULLS)
    pair = F.concat(
        F.lit("("), F.col("_id").cast("string"), F.lit(","), document, F.lit(")")
    )
    return to_documents(datapoints).select(pair.alias("line"))


def from_pairs(pairs: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Parse ``to_pairs`` output into datapoints, keeping the raw ``line``. ``point_id`` comes from the pair's key."""
    # from_json stops at the end of the object, so the closing parenthesis doesn't need to be stripped.
    document = F.from_json(F.expr("substr(line, instr(line, ',') + 1)"), schema)
    key_sql = "try_cast(substr(substring_index(line, ',', 1), 2) AS BIGINT)"
    decoded = pairs.select(document.alias("document"), "line").select(
        "document.*", "line"
    )
    return with_columns(from_documents(decoded), point_id=key_sql)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the flattened datapoint columns decoded from each JSON ``line``, regardless of its formatting.

    ``corrupt`` flags a line that isn't exactly one JSON object; its decoded columns are null. Text
    columns hold the content of a JSON string, or the raw JSON text of any other value. ``point_id``
    and ``date_epoch`` are null if they cannot be parsed.
    """
    fields = [DOCUMENT_FIELDS[column] for column in _TEXT_COLUMNS]
    result_type = to_arrow_type(DECODED_LINE_SCHEMA)

    @F.arrow_udf(DECODED_LINE_SCHEMA)
    def decode_batch(batch: pa.Array) -> pa.Array:
        return decode_datapoints(batch, fields, result_type)

    return expand_struct_once(
        ensure_parallelism(lines), decode_batch(F.col("line").cast("binary"))
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the count and fraction of valid lines that contain each field path and JSON type."""
    batch_counts = ensure_parallelism(
        lines.select(F.col("line").cast("binary"))
    ).mapInArrow(count_fields, FIELD_COUNT_SCHEMA)
    counts = reliable_checkpoint(
        summarize(batch_counts, ["path", "json_type"], lines="sum(lines)")
    )
    total_row = counts.where("path IS NULL").first()
    return with_columns(
        counts.where("path IS NOT NULL"),
        share=F.col("lines") / (total_row.lines if total_row else 1),
    )
