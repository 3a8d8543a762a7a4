"""Inventory of the fields in landed responses, to notice when their shape changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.operators.responses import parsed_responses

_TYPES = {dict: "object", list: "list", str: "string", float: "number", bool: "boolean", type(None): "null"}
#: Fields that a task adds up before it passes them on.
HELD_FIELDS = 100_000
_COUNTS = "path string, type string, responses long, occurrences long, first long, last long"


def fields_of(body: str) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs in a JSON text."""
    found, todo = Counter(), [("$", json.loads(body, parse_int=float))]
    while todo:
        path, value = todo.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[int, int, int, int]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(*key, *value) for key, value in held.items()]
        names = [column.split()[0] for column in _COUNTS.split(", ")]
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    for batch in batches:
        for body, landed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for key, times in fields_of(body).items():
                n, total, first, last = held.get(key, (0, 0, landed, landed))
                held[key] = n + 1, total + times, min(first, landed), max(last, landed)
            if len(held) >= HELD_FIELDS:
                yield counted()
                held.clear()
    yield counted()


def response_fields(responses: DataFrame, endpoint: str) -> DataFrame:
    """Every path in the readable bodies with its types, counts and first and last landing time.

    ``$`` is the body, ``.key`` a member and ``[]`` any element of a list.
    Unreadable bodies give nothing, and of a repeated key the last value counts.
    Each task sends one row per field, not per value.
    """
    bodies = parsed_responses(responses).select(F.to_json("v").alias("body"), F.unix_micros("landed_at").alias("landed"))
    counts = bodies.where(F.col("body").isNotNull()).mapInArrow(_count_fields, _COUNTS)
    return counts.groupBy(F.lit(endpoint).alias("endpoint"), "path", "type").agg(
        F.sum("responses").alias("responses"), F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first")).alias("first_landed"), F.timestamp_micros(F.max("last")).alias("last_landed"))
