"""Decoding of JSON text held in string columns.

Spark's VARIANT parser accepts text with trailing garbage, rejects duplicate
keys and turns ``1.0`` into an integer, so it cannot say whether a line is
exactly one JSON object or whether a number had a fraction. These helpers
decode with Python's strict ``json`` module instead, inside Arrow-batched
pandas UDFs: each call decodes one value and returns plain columns, and all
grouping, deduplication and joining stays in Spark.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from json.decoder import scanstring
from typing import Any, Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType,
                               StructField, StructType)

# Line kinds of a raw JSON Lines file.
BLANK = "blank"
OBJECT = "object"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

# Page body kinds of an endpoint response.
MALFORMED = "malformed"
NOT_ARRAY = "not_array"
EMPTY = "empty"
ARRAY = "array"

# Text that reads fully as a decimal number, e.g. "-92.38078789" or "12".
_DECIMAL_TEXT = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")

# Executors receive this module's UDFs by value, so they run without the
# package being installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str) -> Any:
    raise ValueError(f"{name} is not JSON")


class LongInteger:
    """An integer with more digits than Python converts."""

    def __init__(self, text: str):
        self.text = text


# Python refuses to convert integers of more than 4,300 digits.
_LONG_DIGITS = re.compile(r"\d{4301}")
_GAP = re.compile(r"[ \t\n\r]*")


def _integer(text: str) -> int | LongInteger:
    return int(text) if len(text) <= 4300 else LongInteger(text)


def loads_strict(text: str) -> Any:
    """Parse one JSON value; surrounding white space is allowed, anything
    else after the value, and NaN or Infinity, is an error."""
    text = text.strip()
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        if not _LONG_DIGITS.search(text):
            raise
    return json.loads(text, parse_constant=_reject_constant, parse_int=_integer)


def member_spans(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Key (None in arrays), start and end of every value directly inside a valid
    JSON object or array without outer white space."""
    # Numbers stay text: this only finds where values end.
    scan = json.JSONDecoder(parse_int=str, parse_float=str).scan_once
    in_object = text[0] == "{"
    at = _GAP.match(text, 1).end()
    while text[at] not in "}]":
        key = None
        if in_object:
            key, at = scanstring(text, at + 1, True)
            at = _GAP.match(text, _GAP.match(text, at).end() + 1).end()
        end = scan(text, at)[1]
        yield key, at, end
        at = _GAP.match(text, end).end()
        if text[at] == ",":
            at = _GAP.match(text, at + 1).end()


def change_member(text: str, key: str, change: Callable[[str], str]) -> str:
    """A valid JSON object's text with one string value changed. All else stays as
    written: numbers of any length, spacing and the order of keys."""
    spans = [(start, end) for name, start, end in member_spans(text) if name == key]
    for start, end in reversed(spans):
        if text[start] == '"':
            value = scanstring(text, start + 1, True)[0]
            if change(value) != value:
                text = text[:start] + json.dumps(change(value)) + text[end:]
    return text


def json_kind(value: Any) -> str:
    """Kind of a decoded JSON value, telling integers from other numbers."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, LongInteger)):
        return "integer"
    if isinstance(value, float):
        return "fraction"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


def storable(text: str) -> str:
    """The text with lone surrogates, which UTF-8 cannot hold, as U+FFFD."""
    try:
        text.encode()
        return text
    except UnicodeEncodeError:
        return "".join("\ufffd" if "\ud800" <= c <= "\udfff" else c for c in text)


def string_value(value: Any) -> str | None:
    return storable(value) if isinstance(value, str) else None


def number_value(value: Any) -> float | None:
    """A JSON number, or text that reads fully as a decimal number."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        try:
            return float(value)
        except OverflowError:
            return None
    if isinstance(value, str) and _DECIMAL_TEXT.fullmatch(value):
        return float(value)
    return None


def canonical_json(value: Any) -> str:
    """JSON text that parses back to ``value``; null-valued keys are kept.
    Lone surrogates stay escaped. Raises for numbers that Python cannot hold."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    return text if storable(text) is text else json.dumps(value, separators=(",", ":"))


def element_texts(body: str, elements: list) -> list[str]:
    """The JSON text of every element of a decoded array. An array with numbers
    beyond Python's range keeps its elements as written, on one line each."""
    try:
        return [canonical_json(e) for e in elements]
    except (ValueError, TypeError):
        text = body.strip()
        return [re.sub(r"[\r\n]", " ", text[start:end]) for _, start, end in member_spans(text)]


def classify_line(line: str | None) -> tuple[str, Any]:
    """Return (kind, decoded value) for one raw line."""
    if line is None or not line.strip():
        return BLANK, None
    try:
        value = loads_strict(line)
    except (ValueError, RecursionError):  # nesting beyond the decoder's depth
        return NOT_JSON, None
    if isinstance(value, dict):
        return OBJECT, value
    return NOT_OBJECT, None


def record_line_decoder(string_fields: Iterable[str], number_fields: Iterable[str]):
    """Build a UDF decoding a raw line into ``kind`` plus typed record fields.

    String fields take the key's value only when it is a JSON string; number
    fields take a JSON number or fully numeric text. Other keys are ignored.
    """
    string_fields = tuple(string_fields)
    number_fields = tuple(number_fields)
    schema = StructType(
        [StructField("kind", StringType())]
        + [StructField(f, StringType()) for f in string_fields]
        + [StructField(f, DoubleType()) for f in number_fields])
    columns = ["kind", *string_fields, *number_fields]

    @F.pandas_udf(schema)
    def decode(lines: pd.Series) -> pd.DataFrame:
        out = []
        for line in lines:
            kind, obj = classify_line(line)
            if kind != OBJECT:
                out.append((kind,) + (None,) * (len(columns) - 1))
                continue
            out.append((kind,)
                       + tuple(string_value(obj.get(f)) for f in string_fields)
                       + tuple(number_value(obj.get(f)) for f in number_fields))
        return pd.DataFrame.from_records(out, columns=columns)

    return decode


LINE_FIELD_KINDS = ArrayType(StructType([StructField("field", StringType()),
                                         StructField("kind", StringType())]))


@F.pandas_udf(LINE_FIELD_KINDS)
def field_kinds(lines: pd.Series) -> pd.Series:
    """For object lines, the JSON kind of every top-level key; null otherwise."""
    def one(line):
        kind, obj = classify_line(line)
        if kind != OBJECT:
            return None
        return [{"field": storable(k), "kind": json_kind(v)} for k, v in obj.items()]
    return lines.map(one)


LINE_TEXT = StructType([StructField("kind", StringType()), StructField("text", StringType())])


@F.pandas_udf(LINE_TEXT)
def object_text(lines: pd.Series) -> pd.DataFrame:
    """The line's kind, and for object lines the text with surrounding white
    space removed; used to stage object lines for schema inference."""
    rows = []
    for line in lines:
        kind, _ = classify_line(line)
        rows.append((kind, line.strip() if kind == OBJECT else None))
    return pd.DataFrame.from_records(rows, columns=["kind", "text"])


WHOLE_RECORD = StructType([StructField(name, StringType()) for name in (
    "kind", "id", "name", "brewery_type", "country", "text", "record")])


@F.pandas_udf(WHOLE_RECORD)
def whole_record(lines: pd.Series) -> pd.DataFrame:
    """Kind and main fields of a line, its text without outer white space, and
    that text with the country's outer spaces removed."""
    rows = []
    for line in lines:
        kind, obj = classify_line(line)
        if kind != OBJECT:
            rows.append((kind,) + (None,) * 6)
            continue
        text = line.strip()
        fields = [string_value(obj.get(f)) for f in ("id", "name", "brewery_type", "country")]
        padded = fields[3] is not None and fields[3] != fields[3].strip(" ")
        rows.append((kind, *fields, text,
                     change_member(text, "country", lambda value: value.strip(" ")) if padded else text))
    return pd.DataFrame.from_records(rows, columns=WHOLE_RECORD.fieldNames())


BODIES_AT_ONCE = 50
PAGE_BODY = StructType([
    StructField("kind", StringType()),
    StructField("n", LongType()),
    StructField("records", ArrayType(StringType())),
    StructField("ids", ArrayType(StringType())),
    StructField("types", ArrayType(StringType())),
    StructField("countries", ArrayType(StringType())),
    StructField("first_key", StringType()),
    StructField("last_key", StringType()),
])


def _page_key(element: Any) -> str | None:
    # Equal JSON values give equal keys; only elements with a non-null id count.
    if isinstance(element, dict) and element.get("id") is not None:
        return json.dumps(element, sort_keys=True, separators=(",", ":"), default=lambda n: n.text)
    return None


def decode_body(body: str | None, fields: Iterable[str] = PAGE_BODY.names[2:]) -> dict:
    """Decode one page body into its kind, its element count and those of its
    other ``fields`` that are asked for."""
    if body is None:
        return {"kind": MALFORMED}
    try:
        value = loads_strict(body)
    except (ValueError, RecursionError):  # nesting beyond the decoder's depth
        return {"kind": MALFORMED}
    if not isinstance(value, list):
        return {"kind": NOT_ARRAY}

    def texts(key: str) -> list[str | None]:
        return [string_value(e.get(key)) if isinstance(e, dict) else None for e in value]

    found = {
        "records": lambda: element_texts(body, value),
        "ids": lambda: texts("id"),
        "types": lambda: texts("brewery_type"),
        "countries": lambda: texts("country"),
        "first_key": lambda: _page_key(value[0]) if value else None,
        "last_key": lambda: _page_key(value[-1]) if value else None,
    }
    return {"kind": ARRAY if value else EMPTY, "n": len(value), **{f: found[f]() for f in fields}}


def page_body_decoder(fields: Iterable[str]):
    """Build a UDF decoding page bodies: kind ('malformed', 'not_array', 'empty',
    'array'), element count, and the ``fields`` asked for, among them per element its
    JSON text and string id, type and country as parallel arrays.

    A body holds a whole page of records, and what it decodes to takes several times
    its size. So a worker passes on ``BODIES_AT_ONCE`` before it decodes the next."""
    fields = tuple(fields)
    schema = StructType([PAGE_BODY[name] for name in ("kind", "n", *fields)])
    names = schema.names

    @F.pandas_udf(schema)
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for bodies in batches:
            for start in range(0, len(bodies), BODIES_AT_ONCE):
                found = [decode_body(b, fields) for b in bodies.iloc[start:start + BODIES_AT_ONCE]]
                yield pd.DataFrame({name: pd.Series([d.get(name) for d in found], dtype=object)
                                    for name in names})

    return decode
