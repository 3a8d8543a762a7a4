"""Document fingerprints that follow the order of a text, by Order MinHash.

A text is taken as its runs of a few characters, each numbered by how often it
occurred before. Every hash function picks the numbered runs with the smallest
values, puts them back into text order and hashes them together. Two texts agree
in a value when they share the picked runs in the same order, so the share of
equal values falls with each insertion, deletion, replacement or move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from farewise.llm.storage import bound_batches
from farewise.llm.words import mix
from farewise.operators.ordering import with_position
from farewise.sources.tables import read_table

#: Characters in a run, runs picked by each hash function, and hash functions.
RUN, PICKED, VALUES = 5, 2, 64
#: Hexadecimal digits of one value in a fingerprint.
DIGITS = 4
#: Neighbouring documents that are gathered together, and the most such ranges.
RANGE_ROWS, MAX_RANGES = 512, 100_000
_STEP = 4096
_WORK = np.empty((VALUES, _STEP), dtype=np.uint32)  # used again for every text: fresh memory costs more than the arithmetic
_WEIGHTS = mix(np.arange(1, RUN + PICKED + 1, dtype=np.uint64)) | np.uint64(1)
_FUNCTIONS = (mix(np.arange(100, 100 + VALUES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def _numbered(runs: np.ndarray) -> np.ndarray:
    """A 32-bit value for each run together with the number of equal runs before it."""
    order = np.sort((runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64))
    same = np.zeros(len(runs), dtype=bool)
    same[1:] = order[1:] >> np.uint64(32) == order[:-1] >> np.uint64(32)
    place = np.arange(len(runs))
    before = np.empty(len(runs), dtype=np.uint64)
    before[(order & np.uint64(0xFFFFFFFF)).astype(np.int64)] = place - np.maximum.accumulate(np.where(same, 0, place))
    return (mix(runs + before) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; that of an empty or missing text is all zeros."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(chars):
        return "0" * (VALUES * DIGITS)
    size = min(RUN, len(chars))
    runs = np.full(len(chars) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs += chars[k:k + len(runs)] * _WEIGHTS[k]
    runs = mix(runs)
    numbered = _numbered(runs)
    rows = np.arange(VALUES)[:, None]
    least = np.zeros((VALUES, 0), dtype=np.uint32)
    places = np.zeros((VALUES, 0), dtype=np.int64)
    for low in range(0, len(runs), _STEP):
        part = numbered[low:low + _STEP]
        values = np.multiply(part, _FUNCTIONS, out=_WORK[:, :len(part)])
        for _ in range(min(PICKED, values.shape[1])):
            at = values.argmin(axis=1)[:, None]
            least, places = np.hstack([least, values[rows, at]]), np.hstack([places, at + low])
            values[rows, at] = 0xFFFFFFFF
        keep = np.argsort(least, axis=1, kind="stable")[:, :PICKED]
        least, places = least[rows, keep], places[rows, keep]
    picked = runs[np.sort(places, axis=1)]
    together = mix((picked * _WEIGHTS[RUN:RUN + picked.shape[1]]).sum(axis=1, dtype=np.uint64))
    return (together >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """All columns of ``docs`` and the fingerprint of the whole text as ``name``.

    A column that already has this name is replaced. Null texts count as empty;
    equal texts, repeated rows among them, get equal fingerprints; an empty table
    stays empty. Working memory grows with the longest text only.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(name)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py()) for text in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, StringType())]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values of two fingerprints, 0 to 1."""
    def value(of: Column, i: Column) -> Column:
        return F.substring(of, i * DIGITS + 1, F.lit(DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(VALUES - 1)), lambda i: value(a, i) == value(b, i))
    return F.size(same) / F.lit(float(VALUES))


def range_starts(docs: DataFrame, id_col: str = "doc_id") -> np.ndarray:
    """Ids that cut ``docs`` into ranges of equally many neighbours, at most ``MAX_RANGES``."""
    ids = docs.select(_key(id_col))
    step = max(RANGE_ROWS, -(-ids.count() // MAX_RANGES))
    firsts = with_position(ids, [F.col("key")], "place", 0).where(F.col("place") % step == 0).select("key").distinct().toArrow()
    return np.sort(firsts["key"].to_numpy())


def _key(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key")


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Texts as the length of their UTF-8 bytes and those bytes in zstd form; null stays null."""
    codec = pa.Codec("zstd")
    raw = texts.map(lambda text: text.encode(), na_action="ignore")
    return raw.map(lambda data: len(data).to_bytes(8, "little") + codec.compress(data, asbytes=True), na_action="ignore")


@F.pandas_udf(StringType())
def expanded(packed: pd.Series) -> pd.Series:
    """The texts that :func:`compressed` packed."""
    codec = pa.Codec("zstd")
    return packed.map(lambda data: codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True).decode(), na_action="ignore")


def beside_next(docs: DataFrame, starts: np.ndarray, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` with ``columns`` of the next one as struct ``next``.

    Rows follow each other by integer id, those without an id first and rows with equal ids by
    ``columns``; after the last comes the first. Rows are shuffled once, in the ranges that
    begin at ``starts``; the first row of each range goes to the range before it as well.
    """
    shared, total = docs.sparkSession.sparkContext.broadcast(starts), max(len(starts), 1)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(), side="right") - 1)

    @F.pandas_udf("boolean")
    def is_first(keys: pd.Series) -> pd.Series:
        return pd.Series(np.isin(keys.to_numpy(), shared.value))

    key = _key(id_col)
    placed = docs.select(F.struct("*").alias("row"), key, range_of(key).alias("range"), is_first(key).alias("is_first"))
    before = F.struct(((F.col("range") + total - 1) % total).alias("range"), F.lit(True).alias("after"))
    own = F.struct("range", F.lit(False).alias("after"))
    sent = placed.select("row", "key", F.explode(F.when(F.col("is_first"), F.array(own, before)).otherwise(F.array(own))).alias("to"))
    values = F.struct(*(F.col("row")[c].alias(c) for c in columns))
    following = Window.partitionBy("to.range").orderBy("to.after", "key", *(F.col("row")[c] for c in columns))
    return sent.withColumn("next", F.lead(values).over(following)).where(~F.col("to.after")).select("row.*", "next")


def edited_fingerprints_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far a replaced last quarter, and a different text, move the fingerprint of each document.

    Texts are compressed while they are shuffled to their neighbours.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    packed = with_fingerprints(docs).select("doc_id", "fingerprint", compressed("text").alias("packed"))
    pairs = (beside_next(packed, range_starts(docs), ["packed", "fingerprint"])
             .select("doc_id", "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"),
                     expanded("packed").alias("text"), expanded("next.packed").alias("next_text")))
    n = F.length("text")
    replaced = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - replaced), F.substring("next_text", F.lit(1), replaced))
    rows = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
    return with_fingerprints(rows, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), "near_next")
