"""Language of texts by interpolated Kneser-Ney models of their letters.

Each language has a model of the next letter given the three before it, made
from counts over all its training documents. The models share sorted arrays of
hashed letter sequences, with one column of log probabilities per language, so
one search per letter serves all languages. A text takes the language with the
lowest cross-entropy per letter, and is marked as doubtful where that is higher
than nearly all training texts of the language have.

The probabilities of all sequences are worked out and stored by Spark. Workers
hold all of them, or the most frequent ones if they are too many; the others are
then joined to the texts that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from farewise.llm.storage import bound_batches, materialise
from farewise.llm.words import text_bytes
from farewise.sources.tables import read_table

ORDER, DISCOUNT = 4, 0.75
#: Probabilities that each worker holds; models with more leave the rarer sequences in stored tables.
SHARED_VALUES = 1 << 22
#: Share of a language's recognised training texts that its doubt limit lets pass.
CALIBRATION_SHARE = 0.995
_BYTES, _SPACE = 1 << 20, 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """16-bit code of each letter, the same for upper and lower case; a space for all else.

    Letters up to U+FFFF are their own code. Those above take the codes that no letter has,
    in turn, so letters of one script stay apart; only rare ideographs share codes.
    """
    letters = np.full(0x110000, _SPACE, dtype=np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            letters[code] = ord(letter.lower()[0])
    known = np.unique(letters)
    free = np.setdiff1d(np.arange(1, 1 << 16), known)
    high = known[known >= 1 << 16]
    codes = np.arange(0x110000)
    codes[high] = free[np.arange(len(high)) % len(free)]
    return codes[letters].astype(np.uint16)


def letter_sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row, sequence): each letter or gap, packed with the three before it.

    Runs of other characters count as one gap. Parts of very long texts come in
    separate blocks.
    """
    raw, at = text_bytes(texts)
    rows = np.arange(len(texts))
    parts = np.maximum(-(-np.diff(at) // _BYTES), 1)
    owner = np.repeat(rows, parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = at[owner] + nth * _BYTES
    high = np.minimum(low + _BYTES, at[owner + 1])
    first = 0
    while first < len(owner):
        last = max(first + 1, int(np.searchsorted(high, low[first] + _BYTES, side="right")))
        span = raw[low[first]:high[last - 1]]
        chars = np.concatenate([[0], np.cumsum((span & 0xC0) != 0x80)])
        text = span.tobytes().decode("utf-8", "replace")
        codes = _letters()[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
        ends = np.minimum(chars[high[first:last] - low[first]], len(codes))
        starts = np.concatenate([[0], ends[:-1]])
        keep = codes != _SPACE
        keep[1:] |= codes[:-1] != _SPACE
        kept = np.concatenate([[0], np.cumsum(keep)])
        sizes = kept[ends] - kept[starts]
        part = np.repeat(np.arange(last - first), sizes)
        line = np.full(len(part) + ORDER * (last - first), _SPACE, dtype=np.uint64)
        line[np.arange(len(part)) + ORDER * part + ORDER - 1] = codes[:ends[-1]][keep[:ends[-1]]]
        packed = line[ORDER - 1:].copy()
        for back in range(1, ORDER):
            packed |= line[ORDER - 1 - back:len(line) - back] << np.uint64(16 * back)
        begins = np.cumsum(sizes + ORDER) - sizes - ORDER
        wanted = np.arange(len(part) + last - first) + np.repeat(
            begins - (np.cumsum(sizes + 1) - sizes - 1), sizes + 1)
        yield np.repeat(owner[first:last], sizes + 1), packed[wanted]
        first = last


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << 16 * order) - 1)


class _Table:
    """Rows of values by the hash of their key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = keys * _ODD
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = keys * _ODD
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes


@dataclass
class StoredChances:
    """Tables of all probabilities, one per length of sequence.

    ``chances`` have columns p0, p1, ... by ``sequence``, and ``backoffs`` b0, b1,
    ... by ``context``: one for each language.
    """

    chances: list[DataFrame]
    backoffs: list[DataFrame]
    unseen: float

    @classmethod
    def fit(cls, counts: DataFrame, width: int) -> StoredChances:
        """``counts``: columns n0, n1, ... by ``sequence``, how often each of ``width`` languages has it."""
        each = range(width)
        levels = [counts]
        for order in range(ORDER - 1, 0, -1):  # below the top: in how many longer sequences
            levels.insert(0, materialise(levels[0].groupBy(_last_letters(order).alias("sequence")).agg(
                *(F.sum((F.col(f"n{i}") > 0).cast("double")).alias(f"n{i}") for i in each)), "letter-counts"))
        unseen = 1.0 / (levels[0].count() + 1)
        chances, backoffs = [], []
        for order, level in enumerate(levels, 1):
            level = level.withColumn("context", F.shiftrightunsigned("sequence", 16))
            totals = level.groupBy("context").agg(
                *(F.sum(f"n{i}").alias(f"t{i}") for i in each),
                *(F.sum((F.col(f"n{i}") > 0).cast("double")).alias(f"k{i}") for i in each))
            backoffs.append(materialise(totals.select("context", *(f"t{i}" for i in each), *(
                F.when(F.col(f"t{i}") > 0, DISCOUNT * F.col(f"k{i}") / F.col(f"t{i}")).otherwise(1.0).alias(f"b{i}")
                for i in each)), "letter-backoffs"))
            rows = level.join(backoffs[-1], "context")
            if chances:
                under = chances[-1].select(F.col("sequence").alias("end"), *(F.col(f"p{i}").alias(f"u{i}") for i in each))
                rows = rows.join(under, _last_letters(order - 1) == F.col("end"))
            else:
                rows = rows.select("*", *(F.lit(unseen).alias(f"u{i}") for i in each))
            chances.append(materialise(rows.select("sequence", sum(F.col(f"n{i}") for i in each).alias("n"), *(
                (F.when(F.col(f"n{i}") > 0, (F.col(f"n{i}") - DISCOUNT) / F.col(f"t{i}")).otherwise(0.0)
                 + F.col(f"b{i}") * F.col(f"u{i}")).alias(f"p{i}") for i in each)), "letter-chances"))
        return cls(chances, backoffs, unseen)

    def log_chances(self, wanted: DataFrame, width: int) -> DataFrame:
        """``wanted`` (column ``sequence``) with the log probability v0, v1, ... in each language."""
        each = range(width)
        rows = wanted.select("sequence", *(F.lit(self.unseen).alias(f"v{i}") for i in each))
        for order in range(1, ORDER + 1):
            own = _last_letters(order)
            chances = self.chances[order - 1].withColumnRenamed("sequence", "own").drop("n")
            backoffs = self.backoffs[order - 1].select("context", *(f"b{i}" for i in each))
            rows = (rows.join(chances, own == F.col("own"), "left")
                    .join(backoffs, F.shiftrightunsigned(own, 16) == F.col("context"), "left")
                    .select("sequence", *(F.coalesce(f"p{i}", F.coalesce(f"b{i}", F.lit(1.0)) * F.col(f"v{i}")).alias(f"v{i}")
                                          for i in each)))
        return rows.select("sequence", *(F.log(f"v{i}").alias(f"v{i}") for i in each))


def _last_letters(order: int) -> Column:
    return F.col("sequence").bitwiseAND(F.lit((1 << 16 * order) - 1)) if order < ORDER else F.col("sequence")


def _table(rows: DataFrame, key: str, value: str, width: int) -> _Table:
    found = rows.select(key, *(F.log(f"{value}{i}").cast("float").alias(f"{value}{i}") for i in range(width))).toArrow()
    return _Table(found[key].to_numpy().view(np.uint64),
                  np.stack([found[f"{value}{i}"].to_numpy() for i in range(width)], axis=1))


@dataclass
class LanguageModel:
    """Log probabilities of letters, by sequence (columns: languages).

    If not ``whole``, ``sequences`` has only the most frequent ones of full
    length, and all others are looked up in ``stored``.
    """

    languages: list[str]
    sequences: list[_Table]
    backoffs: list[_Table]
    unseen: float
    limits: np.ndarray
    whole: bool
    stored: StoredChances | None

    @classmethod
    def load(cls, languages: list[str], stored: StoredChances, shared_values: int) -> LanguageModel:
        width = len(languages)
        whole = sum(rows.count() for rows in stored.chances + stored.backoffs) * width <= shared_values
        if whole:
            sequences = [_table(rows, "sequence", "p", width) for rows in stored.chances]
            backoffs = [_table(rows, "context", "b", width) for rows in stored.backoffs]
        else:
            top = stored.chances[-1].orderBy(F.desc("n"), "sequence").limit(max(1, shared_values // width))
            sequences, backoffs = [_table(top, "sequence", "p", width)], []
        return cls(languages, sequences, backoffs, float(np.log(stored.unseen)), np.full(width, np.inf), whole, stored)

    def _log_chances(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        if not self.whole:
            place, found = self.sequences[0].find(keys)
            return np.where(found[:, None], self.sequences[0].values[place], np.float32(0))
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.unseen, dtype=np.float32)
        table, own = self.sequences[order - 1], keys & _mask(order) if order < ORDER else keys
        place, found = table.find(own)
        out = table.values[place]
        if not found.all():
            missing = np.flatnonzero(~found)
            contexts = self.backoffs[order - 1]
            place, known = contexts.find(own[missing] >> np.uint64(16))
            out[missing] = self._log_chances(keys[missing], order - 1) + contexts.values[place] * known[:, None]
        return out

    def cross_entropy(self, texts: pa.Array, rare: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Mean surprise per letter (rows: texts, columns: languages), and whether there is a letter.

        ``rare``: summed log probabilities of the sequences that are not held here.
        """
        total = np.zeros((len(texts), len(self.languages))) if rare is None else -rare
        size, letters = np.zeros(len(texts)), np.zeros(len(texts))
        for row, packed in letter_sequences(texts):
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            owner = row[starts]
            total[owner] -= np.add.reduceat(self._log_chances(packed), starts, axis=0, dtype=np.float64)
            size[owner] += np.diff(starts, append=len(row))
            letters[owner] += np.add.reduceat((packed & _mask(1)) != _SPACE, starts, dtype=np.int64)
        return total / np.maximum(size, 1)[:, None], letters > 0


def fit_languages(docs: DataFrame, shared_values: int = SHARED_VALUES) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of all ``docs`` that have both; None if there are none."""
    spark = docs.sparkSession
    bound_batches(spark)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            language = names.indices.to_numpy().astype(np.int64)
            for row, packed in letter_sequences(batch.column(1)):
                for code in np.unique(language[row]):
                    keys, n = np.unique(packed[language[row] == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names.dictionary[int(code)].as_py()] * len(keys)),
                         pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["lang", "sequence", "n"])

    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return None
    counts = labelled.mapInArrow(count, "lang string, sequence long, n long").groupBy("sequence").agg(
        *(F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)).cast("double").alias(f"n{i}")
          for i, language in enumerate(languages)))
    stored = StoredChances.fit(materialise(counts, "letter-counts"), len(languages))
    model = LanguageModel.load(languages, stored, shared_values)
    own = predict_language(labelled, model).where("lang = language").groupBy("lang").agg(
        F.percentile_approx("language_entropy", CALIBRATION_SHARE, 10_000).alias("limit"))
    limits = {r["lang"]: r["limit"] for r in own.collect()}
    # a language that none of its own texts is recognised as is always doubtful
    model.limits = np.array([limits.get(language, -np.inf) for language in model.languages])
    return model


def _with_rare_sequences(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` and ``_rare``: summed log probabilities of the sequences that workers don't hold.

    The sums go by two hashes of the text, so copies of a text share them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, stored=None))
    width = len(model.languages)
    hashes = [F.xxhash64("text").alias("_hash"), F.xxhash64(F.lit(1), "text").alias("_hash2")]

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, part = -1, 0
            for row, packed in letter_sequences(batch.column(2)):
                part = part + 1 if row[0] == last else 0  # only the first text of a block can go on from the one before
                first, last = row[0], row[-1]
                absent = ~shared.value.sequences[0].find(packed)[1]
                row, packed = row[absent], packed[absent]
                order = np.lexsort((packed, row))
                row, packed = row[order], packed[order]
                new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (packed[1:] != packed[:-1]))[:len(row)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[new])), batch.column(1).take(pa.array(row[new])),
                     pa.array(np.where(row[new] == first, part, 0)), pa.array(packed[new].view(np.int64)),
                     pa.array(np.diff(new, append=len(row)))], ["_hash", "_hash2", "part", "sequence", "n"])

    key = ["_hash", "_hash2"]
    rare = materialise(
        docs.select(*hashes, "text").mapInArrow(missing, "_hash long, _hash2 long, part long, sequence long, n long")
        .groupBy(*key, "part", "sequence").agg(F.max("n").alias("n")), "rare-sequences")
    values = materialise(model.stored.log_chances(rare.select("sequence").distinct(), width), "rare-chances")
    sums = materialise(rare.join(values, "sequence").groupBy(*key).agg(
        F.array(*(F.sum(F.col("n") * F.col(f"v{i}")) for i in range(width))).alias("_rare")), "rare-sums")
    return docs.select("*", *hashes).join(sums, key, "left").select(
        *docs.columns, F.coalesce("_rare", F.array(*[F.lit(0.0)] * width)).alias("_rare"))


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` with ``language``, ``language_score`` (0 to 1),
    ``language_entropy`` and ``language_doubtful``; columns of these names are replaced.

    Null texts, texts without a letter, and all texts without a model get
    language ``und`` with score 0. Ties go to the first language by name.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    added = [StructField("language", StringType()), StructField("language_score", DoubleType()),
             StructField("language_entropy", DoubleType()), StructField("language_doubtful", BooleanType())]
    docs = docs.drop(*(field.name for field in added))
    shared = spark.sparkContext.broadcast(model and replace(model, stored=None))
    schema, at = StructType([*docs.schema.fields, *added]), docs.columns.index("text")
    names_out, width = schema.names, len(docs.columns)
    if model is not None and not model.whole:
        docs = _with_rare_sequences(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, score = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            lowest, doubtful = np.zeros(len(batch)), np.ones(len(batch), dtype=bool)
            if model is not None and len(batch):
                rare = None if model.whole else batch.column(width).flatten().to_numpy().reshape(len(batch), -1)
                entropy, known = model.cross_entropy(batch.column(at), rare)
                best = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(batch)), best]
                share = 1 / np.exp(lowest[:, None] - entropy).sum(axis=1)
                names[known] = np.array(model.languages, dtype=object)[best[known]]
                score[known] = share[known]
                doubtful = ~known | (lowest > model.limits[best])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(names, pa.string()), pa.array(score), pa.array(lowest), pa.array(doubtful)],
                names_out)

    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept apart to measure the models: a fifth, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language and score of every document, learnt from the documents not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_doubtful").alias("doubtful"))
