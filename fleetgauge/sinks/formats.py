"""Supported lossless file formats for tables."""

PARQUET, ORC, JSON = "parquet", "orc", "json"

# JSON repeats every field name on every line, so even the fastest gzip level reduces size by 90%.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Reader and writer options for each format.
FORMAT_OPTIONS = {
    PARQUET: {},
    ORC: {},
    JSON: {"ignoreNullFields": "false", "mode": "FAILFAST", **FAST_GZIP_OPTIONS},
}


def validate_format(name: str) -> str:
    """Return ``name`` if it is a supported format; otherwise raise ValueError."""
    if name not in FORMAT_OPTIONS:
        raise ValueError(
            f"a format must be one of {', '.join(FORMAT_OPTIONS)}, got {name!r}"
        )
    return name
