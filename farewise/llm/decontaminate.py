"""Find benchmark passages in training texts, tolerating substituted words.

Fixed masks pick some word positions of a window and ignore the others, so two
passages still share a hash where a substitution falls on an ignored position.
Each shared hash aligns a benchmark item with a text; the words around it are
then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from farewise.llm.storage import bound_batches, materialise
from farewise.llm.words import windows, word_hashes
from farewise.sources.tables import read_table

#: Word positions that count, for each mask. One substitution anywhere, and
#: most pairs of them, leave a mask untouched within a stretch of 13 words.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 7, 8), (0, 2, 3, 6, 8, 9), (0, 1, 5, 6, 8, 10))
#: Words compared around a hit, and the share of them that must be equal.
STRETCH, EQUAL_SHARE = 13, 0.8
#: Items of up to so many words have masks of their own, as changes can touch all of the above.
SHORT = 11
#: Benchmark words whose hashes are broadcast at once; larger benchmarks take several passes.
BLOCK_WORDS = 1_000_000
_BITS = 22
#: Equal seeds that are looked at together; repetitive texts have very many.
SLICE_PAIRS = 1 << 20


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for an item of ``size`` words, one of which any allowed changes leave untouched.

    The words are dealt into parts, and each mask leaves out as many parts as words may change.
    """
    changes = next(n for n in range(size, -1, -1) if size - n >= EQUAL_SHARE * size)
    parts = 2 * changes + 1
    return [tuple(i for i in range(size) if i * parts // size not in left_out)
            for left_out in combinations(range(parts), changes)]


class SeedIndex:
    """Hashes of the masked windows of some benchmark items, sorted for lookup."""

    def __init__(self, keys: list[int], texts: pa.Array) -> None:
        self.keys = np.array(keys, dtype=np.int64)
        self.words, self.at = word_hashes(texts)
        seeds, places = [], []
        for which, mask in enumerate(MASKS):
            hashes = windows(self.words, mask) + np.uint64(which)
            item = np.searchsorted(self.at, np.arange(len(hashes)), side="right") - 1
            inside = np.arange(len(hashes)) + max(mask) < self.at[item + 1]
            seeds.append(hashes[inside])
            places.append(np.flatnonzero(inside))
        seed, place = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seed, kind="stable")
        self.seeds, self.places = seed[order], place[order]
        self.seen = np.zeros(1 << _BITS, dtype=bool)
        self.seen[self.seeds >> np.uint64(64 - _BITS)] = True
        self.short = {}
        for item in range(len(self.keys)):
            size = int(self.at[item + 1] - self.at[item])
            if 0 < size <= SHORT:
                for mask in short_masks(size):
                    seed = windows(self.words[self.at[item]:self.at[item + 1]], mask)[0]
                    self.short.setdefault((size, mask), {}).setdefault(int(seed), []).append(item)

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in the texts, position in the items) with an equal seed, in slices."""
        for which, mask in enumerate(MASKS):
            hashes = windows(words, mask) + np.uint64(which)
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _BITS)])
            low = np.searchsorted(self.seeds, hashes[maybe])
            many = np.searchsorted(self.seeds, hashes[maybe], side="right") - low
            total, start = np.cumsum(many), 0
            while start < len(maybe):
                done = total[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(total, done + SLICE_PAIRS, side="right")))
                times = many[start:end]
                first = np.repeat(low[start:end] - np.cumsum(times) + times, times)
                yield np.repeat(maybe[start:end], times), self.places[first + np.arange(len(first))]
                start = end

    def shifts(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Distinct (row, item, distance of the text from the item) at which a seed is equal."""
        span = len(words) + len(self.words) + 1
        codes = [np.zeros(0, dtype=np.int64)]
        for left, right in self.hits(words):
            rows = np.searchsorted(at, left, side="right") - 1
            items = np.searchsorted(self.at, right, side="right") - 1
            codes.append(np.unique((rows * len(self.keys) + items) * span + left - right + len(self.words)))
            if len(codes) > 16:
                codes = [np.unique(np.concatenate(codes))]
        for code in np.unique(np.concatenate(codes)).tolist():
            pair, shift = divmod(code, span)
            yield *divmod(pair, len(self.keys)), shift - len(self.words)

    def overlaps(self, words: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item key, first word, words, equal words) of the best overlap of each row and item."""
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}

        def found(row: int, item: int, start: int, size: int, equal: int) -> None:
            key = (row, int(self.keys[item]))
            best[key] = max(best.get(key, (0, 0, 0, 0)), (equal, -int(start - at[row]), size, 0))

        for row, item, shift in self.shifts(words, at):
            start = max(self.at[item], at[row] - shift)  # of the stretch that both sides cover
            end = min(self.at[item + 1], at[row + 1] - shift)
            size = min(STRETCH, int(self.at[item + 1] - self.at[item]))
            if end - start < size:
                continue
            same = self.words[start:end] == words[start + shift:end + shift]
            sums = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(sums[size:] - sums[:-size] >= EQUAL_SHARE * size)
            if len(good):
                low, high = int(good[0]), int(good[-1]) + size
                found(row, item, start + shift + low, high - low, int(sums[high] - sums[low]))
        for (size, mask), seeds in self.short.items():
            hashes = windows(words, mask)
            for place in np.flatnonzero(np.isin(hashes, np.array(list(seeds), dtype=np.uint64))):
                row = int(np.searchsorted(at, place, side="right")) - 1
                if place + size <= at[row + 1]:
                    for item in seeds[int(hashes[place])]:
                        equal = int((words[place:place + size] == self.words[self.at[item]:self.at[item + 1]]).sum())
                        if equal >= EQUAL_SHARE * size:
                            found(row, item, place, size, equal)
        return [(row, key, -start, size, equal) for (row, key), (equal, start, size, _) in sorted(best.items())]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       item_col: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: ids, first_word, n_words, n_equal.

    An item is found where a stretch of 13 of its words (all, if it has fewer)
    equals the text in at least 80 %, so items of up to four words must occur
    unchanged; case is ignored. Null and empty texts and items match nothing; rows that repeat an
    id give rows of their own; other columns are ignored. Item ids are integers.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_col).alias("doc"), F.lower(F.col("text").cast("string")).alias("text"))
    schema = StructType([StructField(id_col, rows.schema["doc"].dataType), StructField(item_col, LongType()),
                         *(StructField(c, IntegerType()) for c in ("first_word", "n_words", "n_equal"))])
    found = spark.createDataFrame([], schema)

    def search(keys: list[int], texts: list[str]) -> DataFrame:
        index = spark.sparkContext.broadcast(SeedIndex(keys, pa.array(texts, pa.string())))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = index.value.overlaps(*word_hashes(batch.column(1)))
                row, item, *rest = zip(*hits, strict=True) if hits else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                     *(pa.array(c, pa.int32()) for c in rest)], schema.names)

        return rows.mapInArrow(run, schema)

    keys, texts, size = [], [], 0
    items = benchmark.where(F.col("text").isNotNull() & F.col(item_col).isNotNull())
    for item in items.select(F.col(item_col).cast("long"), F.lower("text")).toLocalIterator():
        keys.append(item[0])
        texts.append(item[1])
        size += len(item[1]) // 2 + 1
        if size >= BLOCK_WORDS:
            found = found.unionByName(materialise(search(keys, texts), "overlaps"))
            keys, texts, size = [], [], 0
    return found.unionByName(search(keys, texts)) if keys else found


def benchmark_overlaps_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and where it begins."""
    return benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
