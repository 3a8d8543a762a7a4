"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over counts per length, not over documents: at most one count
for each length reaches the driver, whatever the size of the corpus. Documents
then take the planned places by their rank within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.llm.storage import bound_batches, materialise
from farewise.sources.tables import read_table

#: Split pattern and special token of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Chunks whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
SEQUENCE_LENGTH = 2048


class Encoder:
    """Token ids of texts as native unsigned 32-bit values.

    A token never spans a space that other text follows, so texts are cut there
    and the ids of repeated chunks are looked up. Texts with more white space
    after a space, or with a special token, are encoded whole.
    """

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=SPECIAL)
        self.known: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in SPECIAL):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        ids_of, known = self.encoding.encode_ordinary, self.known
        out = [array("I", ids_of(first)).tobytes()]
        for chunk in rest:
            ids = known.get(chunk)
            if ids is None:
                if not chunk or chunk[0].isspace():
                    return self.encode_whole(text)
                ids = array("I", ids_of(" " + chunk)).tobytes()
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(chunk) <= 64:
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)


def token_pieces(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, task, nth.

    Each document ends with id 0. Only documents longer than ``length`` are
    cut; all their pieces are full but the first, which may be shorter. ``nth``
    counts the pieces of the same length that the same task made before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(ranks_file), TaskContext.get().partitionId()
        made = [0] * (length + 1)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + b"\0\0\0\0"
                n = len(ids) // 4
                piece, start, end = 0, 0, n % length or length
                while start < n:
                    size = end - start
                    rows.append((row, piece, start, size, zlib.crc32(ids[4 * start:4 * end]), task,
                                 made[size]))
                    made[size] += 1
                    piece, start, end = piece + 1, end, end + length
            if rows:
                row, *columns = (np.array(c, dtype=np.int64) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(columns[0].astype(np.int32)),
                     *map(pa.array, columns[1:])],
                    ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, "
                                "start long, length long, ids_crc32 long, task long, nth long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts per length.

    Returns slots (length, first_rank, last_rank, per_sequence, first_sequence,
    offset): piece ``first_rank + i`` of that length goes to sequence
    ``first_sequence + i // per_sequence``, after ``i % per_sequence`` others of
    its slot. Equal sequences stay together as one group, so the plan has a few
    slots for each length, however many pieces there are.
    """
    open_groups: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, sequences)
    slots, sequences = [], 0
    for size in sorted(counts, reverse=True):
        left, rank = counts[size], 0

        def place(first: int, many: int, free: int, each: int, size: int = size) -> None:
            nonlocal left, rank
            slots.append((size, rank, rank + many * each, each, first, capacity - free))
            if rest := free - each * size:
                open_groups.setdefault(rest, []).append((first, many))
            rank, left = rank + many * each, left - many * each

        for free in sorted(f for f in open_groups if f >= size):
            groups = open_groups.pop(free)
            while groups and left:
                first, many = groups.pop()
                each = free // size
                full = min(many, left // each)
                if full:
                    place(first, full, free, each)
                if full < many and left:  # fewer pieces than one more sequence would hold
                    place(first + full, 1, free, left)
                    full += 1
                if full < many:
                    groups.append((first + full, many - full))
            if groups:
                open_groups.setdefault(free, []).extend(groups)
            if not left:
                break
        each = capacity // size
        if full := left // each:
            first, sequences = sequences, sequences + full
            place(first, full, capacity, each)
        if left:
            first, sequences = sequences, sequences + 1
            place(first, 1, capacity, left)
    return slots


def pack(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document: id, piece, start, length, ids_crc32,
    sequence_id, offset.

    A null or empty text is one piece that holds the final id 0 only. Rows that
    repeat an id, and rows without one, are packed like any others. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = materialise(token_pieces(docs, ranks_file, length, id_col, text_col), "pieces")
    by_task = materialise(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    totals = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row a length
    slots = plan_sequences({r["length"]: r["n"] for r in totals}, length)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    plan = spark.createDataFrame(slots, "length long, _from long, _to long, _each long, _sequence long, _offset long")
    ranked = (pieces.join(ranks, ["length", "task"])
              .withColumn("_rank", F.col("_before") + F.col("nth")))
    index = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(F.col("id").alias(id_col), "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("_sequence") + F.expr("(_rank - _from) div _each")).alias("sequence_id"),
                    (F.col("_offset") + index % F.col("_each") * ranked["length"]).alias("offset")))


def packed_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document, for a training data loader."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, sf_dir, "documents"), ranks_file)
