"""Strict JSON Lines decoding that preserves the original text of each value.

``from_json`` is unsuitable for exports that are compared with the store as exact text: it ignores
trailing content after the first value and normalizes numbers, so ``-71.50`` becomes ``-71.5``.
Tasks therefore pass Arrow batches of lines to Python's parser. This module is pickled by value
and shipped with the job, so executors don't need the library installed.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numeric literals are kept as raw bytes to distinguish them from strings.
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_INTEGER = re.compile(r"[+-]?[0-9]+")
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_SEPARATOR = re.compile(r"\s*[{:,]\s*")
# An unpaired surrogate can appear as a JSON escape but cannot be encoded as UTF-8.
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def decode_datapoints(
    lines: pa.Array, text_fields: Sequence[str], result_type: pa.StructType
) -> pa.Array:
    """Decode each binary line into a corrupt-record flag, ``_id``, ``date.epoch`` and ``text_fields``."""
    parser, rows = _create_parser(), []
    corrupt_row = (True, *[None] * (result_type.num_fields - 1))
    for line in lines.to_pylist():
        document = _parse_object(line, parser)
        if document is None:
            rows.append(corrupt_row)
            continue
        date = document.get("date")
        epoch = _parse_integer(date.get("epoch")) if isinstance(date, dict) else None
        text_values = [
            _extract_text(document.get(name), name, line, parser)
            for name in text_fields
        ]
        rows.append((False, _parse_integer(document.get("_id")), epoch, *text_values))
    return pa.array(rows, result_type)


def count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count lines by ``path`` and ``json_type`` within each batch. The root object has a null path."""
    parser = _create_parser()
    result_type = pa.struct(
        {"path": pa.string(), "json_type": pa.string(), "lines": pa.int64()}
    )
    for batch in batches:
        counts = Counter()
        for line in batch.column(0).to_pylist():
            if (document := _parse_object(line, parser)) is not None:
                counts.update(_collect_field_types(document))
        rows = [
            (path and _replace_surrogates(path), _JSON_TYPES[value_type], count)
            for (path, value_type), count in counts.items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, result_type))


def _create_parser() -> json.JSONDecoder:
    # NaN and Infinity are not valid JSON. Passing them to int() rejects them with a ValueError.
    return _AnyDepthDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=int
    )


class _AnyDepthDecoder(json.JSONDecoder):
    """JSON decoder that falls back to an explicit stack when nesting exceeds the recursion limit."""

    def raw_decode(self, s: str, idx: int = 0) -> tuple[object, int]:
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            return self._without_recursion(s, idx)

    def _without_recursion(self, text: str, pos: int) -> tuple[object, int]:
        def consume(token: str, required: bool = False) -> bool:
            nonlocal pos
            pos = _WHITESPACE.match(text, pos).end()
            if matched := text.startswith(token, pos):
                pos = _WHITESPACE.match(text, pos + 1).end()
            elif required:
                raise ValueError(f"expected {token!r} at {pos}")
            return matched

        stack = [root := []]
        while True:
            container, key = stack[-1], None
            if isinstance(container, dict):
                if not text.startswith('"', pos):
                    raise ValueError(f"expected a name at {pos}")
                key, pos = super().raw_decode(text, pos)
                consume(":", required=True)
            value = {} if consume("{") else [] if consume("[") else None
            if not (is_container := value is not None):
                value, pos = super().raw_decode(text, pos)
            if key is None:
                container.append(value)
            else:
                container[key] = value
            if is_container and not consume(_CLOSING_BRACKETS[type(value)]):
                stack.append(value)
                continue
            while len(stack) > 1 and not consume(","):
                consume(_CLOSING_BRACKETS[type(stack.pop())], required=True)
            if len(stack) == 1:
                return root[0], len(text[:pos].rstrip())


def _parse_object(line: bytes | None, parser: json.JSONDecoder) -> dict | None:
    """Parse a line as exactly one JSON object, or return None. Duplicate keys keep their last value."""
    try:
        parsed = parser.decode(line.decode()) if line else None
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _extract_text(
    value: object, field_name: str, line: bytes, parser: json.JSONDecoder
) -> str | None:
    """Return a field as text: the decoded value for strings, None for null, and the raw JSON otherwise."""
    if isinstance(value, str):
        return value if value.isascii() else _replace_surrogates(value)
    if isinstance(value, bytes):
        return value.decode()
    return None if value is None else _spellings(line.decode(), parser)[field_name]


def _spellings(text: str, parser: json.JSONDecoder) -> dict[str, str]:
    """Map each top-level key of a valid, non-empty JSON object to the raw text of its value."""
    raw_values, end = {}, 0
    while separator := _SEPARATOR.match(text, end):
        key, end = parser.raw_decode(text, separator.end())
        start = _SEPARATOR.match(text, end).end()
        _, end = parser.raw_decode(text, start)
        raw_values[key] = text[start:end]
    return raw_values


def _parse_integer(value: object) -> int | None:
    """Parse a number, numeric string or ``{"$numberLong": "123"}`` as a 64-bit integer.

    Fractions are truncated toward zero. Invalid or out-of-range values return None.
    """
    pattern = _NUMBER
    if isinstance(value, bytes):
        value = value.decode()
    elif isinstance(value, dict):
        value = value.get("$numberLong")
        pattern = _INTEGER
    if not isinstance(value, str) or not pattern.fullmatch(value):
        return None
    if len(value) < 19 and value.isdigit():
        return int(value)
    # Use float only to screen for extreme exponents, since it loses precision for keys above 2^53.
    magnitude = abs(float(value))
    if magnitude > 1e19:
        return None
    integer = int(Decimal(value)) if magnitude else 0
    return integer if -(2**63) <= integer < 2**63 else None


def _collect_field_types(document: dict) -> set[tuple[str | None, type]]:
    """Collect the path and type of the root and every field, traversing nested objects but not arrays."""
    field_types = {(None, dict)}
    stack = [("", document)]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            field_types.add((prefix + key, type(value)))
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
    return field_types


def _replace_surrogates(text: str) -> str:
    return _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
