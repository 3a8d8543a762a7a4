"""Draw documents that resemble a target corpus, by importance weights.

A document's weight is the mean log ratio of how often its words occur in the
target and in the documents themselves, over hashed words. Gumbel noise on top
makes the highest scores a random draw without replacement that favours high
weights. The scores are put in order by a radix sort: for each digit of the sort
key, from the last to the first, rows move to the place that the counts of
smaller digits, and of equal digits before them, leave for them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.llm.storage import bound_batches, materialise
from farewise.llm.words import text_bytes
from farewise.sources.tables import read_table

#: Hash buckets, longest run of words that counts, fewest words of a drawn document,
#: percentage drawn, and seed of the noise.
BUCKETS, RUN, LEAST_WORDS, PERCENT, SEED = 10_000, 1, 20, 10, 2024
#: Most bits of one digit of the sort key, and rows that are counted together.
DIGIT_BITS, BLOCK_ROWS = 16, 1 << 18
#: Words longer than this are hashed one at a time.
_LONG = 48
#: Lower-case form of each byte of a word; 0 for bytes between words.
_LOWER = np.zeros(256, dtype=np.uint8)
_LOWER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_LOWER[65:91] = _LOWER[97:123]


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _crc_on(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 checksums ``before``, each carried on over the bytes of one word."""
    order = np.argsort(-sizes, kind="stable")
    at, sizes = starts[order], sizes[order]
    crc = ~before[order]
    long = int(np.searchsorted(-sizes, -_LONG))
    ends = np.searchsorted(-sizes, -np.arange(int(sizes[long]) if long < len(sizes) else 0))
    for k, end in enumerate(ends):
        part = crc[long:end]
        crc[long:end] = _CRC[(part ^ raw[at[long:end] + k]) & np.uint32(255)] ^ part >> np.uint32(8)
    crc = ~crc
    for i in range(long):
        crc[i] = zlib.crc32(raw[at[i]:at[i] + sizes[i]], int(before[order[i]]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def word_buckets(texts: pa.Array, run: int = RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every run of 1 to ``run`` words, and the number of words of each row."""
    raw, ends = text_bytes(texts)
    raw = _LOWER[raw]
    apart = np.zeros(len(raw) + 1, dtype=bool)
    apart[ends] = True
    inside = raw > 0
    apart[1:-1] |= inside[1:] != inside[:-1]
    edges = np.flatnonzero(apart)
    edges = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
    starts, sizes = edges[0], edges[1] - edges[0]
    owner = np.searchsorted(ends, starts, side="right") - 1
    found, rows = [], []
    crc = np.zeros(len(starts), dtype=np.uint32)
    for n in range(run):
        if n:  # carry each run on over a space and the word after it
            same = owner[n:] == owner[:len(owner) - n]
            crc = ~crc[:len(crc) - 1]
            crc = ~(_CRC[(crc ^ np.uint32(32)) & np.uint32(255)] ^ crc >> np.uint32(8))
            crc = _crc_on(raw, starts[n:], sizes[n:], crc)
        else:
            same = np.ones(len(starts), dtype=bool)
            crc = _crc_on(raw, starts, sizes, crc)
        found.append(crc[same] % np.uint32(buckets))
        rows.append(owner[:len(same)][same])
    return np.concatenate(found).astype(np.int64), np.concatenate(rows), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_col: str, run: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall in each bucket; every task adds up its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(word_buckets(batch.column(0), run, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    sums = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, dtype=np.int64)
    total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the source, in thousandths."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _digits(rows: DataFrame, keys: list[Column]) -> list[Column]:
    """Digits that order the rows by the long integers ``keys``, least significant first."""
    halves = [half for key in keys for half in (F.shiftright(key, 32), key.bitwiseAND(0xFFFFFFFF))]
    ends = rows.agg(*(f(half) for half in halves for f in (F.min, F.max))).first()
    digits = []
    for i, half in reversed(list(enumerate(halves))):
        low, high = ends[2 * i] or 0, ends[2 * i + 1] or 0
        bits = (high - low).bit_length()
        passes = -(-bits // DIGIT_BITS)
        for p in range(passes):
            width = -(-bits // passes)
            digits.append(F.shiftright(half - low, p * width).bitwiseAND((1 << width) - 1))
    return digits or [F.lit(0)]  # equal rows take one pass too, which closes the gaps between their places


def radix_ranks(rows: DataFrame, keys: list[Column], name: str = "rank") -> DataFrame:
    """Number ``rows`` 1, 2, 3... by the long integers ``keys``, none of them null.

    Rows lie in blocks of bounded size. A pass counts the rows of each block and
    digit; sums over those counts say where the first of them goes, and the others
    follow in their order. No task gets more than one block of a digit, however many rows share it.
    """
    place = F.monotonically_increasing_id()
    rows = materialise(rows.withColumn("_block", F.spark_partition_id().cast("long")).withColumn("_place", place), "unsorted")
    for digit in _digits(rows, keys):
        dealt = rows.withColumn("_digit", digit)
        counts = materialise(dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_n")), "digit-counts")
        earlier = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
        smaller = (counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))  # at most one row for each value of a digit
                   .select("_digit", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_smaller")))
        before = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.join(F.broadcast(smaller), "_digit").select(
            "_digit", "_block", (F.col("_smaller") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_offset"))
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
        moved = dealt.withColumn("_within", within).join(offsets, ["_digit", "_block"])
        place = F.col("_offset") + F.col("_within") - 1
        rows = materialise(moved.withColumn("_place", place).withColumn("_block", F.floor(F.col("_place") / BLOCK_ROWS))
                           .select(*rows.columns), "digit-sorted")
    return rows.withColumn(name, F.col("_place") + 1).drop("_block", "_place")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, run: int = RUN, least_words: int = LEAST_WORDS,
                   buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_features, weight, score, rank.

    Drawn documents have a rank, 1 for the highest score; join them with ``docs`` to get
    their texts. ``percent`` of the documents with at least ``least_words`` words are
    drawn, those with a smaller id first where scores are equal. Null and empty texts
    have no features and weight 0. Documents without an id have no score and aren't
    drawn. Repeated rows are scored and ranked one by one. Empty tables give no
    rows; an empty target leaves the weights to the documents alone. Ids are
    integers; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col))
    gains = bucket_gains(bucket_counts(docs, text_col, run, buckets), bucket_counts(target, text_col, run, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows, words = word_buckets(batch.column(1), run, buckets)
            count = np.bincount(rows, minlength=len(batch))
            # sums of integers far below 2 ** 53 are exact in doubles
            total = np.bincount(rows, weights=shared.value[found], minlength=len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (count, total // np.maximum(count, 1), words))],
                                             [id_col, "n_features", "weight", "n_words"])

    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    scored = materialise(texts.mapInArrow(weigh, f"{id_col} long, n_features long, weight long, n_words long")
                         .withColumn("score", F.col("weight") + noise), "scored-documents")
    may_draw = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = radix_ranks(scored.where(may_draw), [-F.col("score"), F.col(id_col)])
    drawn = scored.where(may_draw).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked.withColumn("rank", rank).unionByName(scored.where(~may_draw).withColumn("rank", F.lit(None).cast("long")))
            .select(id_col, "n_features", "weight", "score", "rank"))


def drawn_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, with the score of every document."""
    return draw_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
