"""Text quality by nearest labelled neighbours in a latent-semantic space.

Texts become counts of hashed words, weighted by their rarity among all
documents and projected on the leading directions of a labelled sample. The shape
of a text, trigrams of character classes and repeated words, is projected likewise
and added. Every document is compared with every vector of that sample; the
nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from farewise.llm.storage import bound_batches, materialise
from farewise.llm.words import mix, text_bytes, word_hashes
from farewise.sources.tables import read_table

#: Hashed trigram features, latent dimensions, and voting neighbours.
FEATURES, DIMENSIONS, NEIGHBOURS = 1024, 48, 15
#: Hashed words. Scripts without spaces count by pairs of letters as well.
WORDS = 1 << 16
#: Random directions on which words are placed before the leading ones are found.
SIGNS = 512
#: Labelled documents the model keeps at most; this bounds what is broadcast.
MAX_LABELLED = 4000
#: Tasks that share the labelled documents.
SAMPLE_TASKS = 8
#: Documents from this score on are kept.
KEEP_FROM = 0.7
#: How far back a word counts as repeated, and how much each repeat weighs.
LOOK_BACK, REPEAT_WEIGHT = 4, 4
_ROWS, _BYTES = 512, 1 << 18
#: Letters by case, digits, and every other character as itself: the shape of a text,
#: which tells prose from junk alike in every language.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[[*range(97, 123), *range(128, 256)]] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Square roots of counts of shape trigrams and word repeats, a block of rows at a time."""
    raw, at = text_bytes(texts)
    words, word_at = word_hashes(texts)
    row = 0
    while row < len(texts):
        last = min(len(texts), row + _ROWS, max(row + 1, int(np.searchsorted(at, at[row] + _BYTES)) - 1))
        counts = np.zeros((last - row) * FEATURES, dtype=np.int64)
        for low in range(at[row], at[last], _BYTES):
            part = _SHAPE[raw[low:min(low + _BYTES + 2, at[last])]]
            if len(part) < 3:
                continue
            code = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA6B) + part[2:] * np.uint32(0xC2B2AE35)
            code = LOOK_BACK + (code >> np.uint32(8)).astype(np.int64) % (FEATURES - LOOK_BACK)
            bounds = np.clip(at[row:last + 1] - low, 0, len(code))
            owner = np.repeat(np.arange(last - row), np.diff(bounds))
            inside = np.arange(low, low + len(code)) + 2 < at[row + 1:last + 1][owner]
            counts += np.bincount((owner * FEATURES + code)[inside], minlength=len(counts))
        grid = counts.reshape(-1, FEATURES)
        span, bounds = words[word_at[row]:word_at[last]], word_at[row:last + 1] - word_at[row]
        for back in range(1, LOOK_BACK + 1):
            same = np.zeros(len(span) + 1, dtype=np.int64)
            same[back + 1:] = np.cumsum(span[back:] == span[:-back])
            grid[:, back - 1] = REPEAT_WEIGHT * np.maximum(
                same[bounds[1:]] - same[np.minimum(bounds[:-1] + back, bounds[1:])], 0)
        yield np.sqrt(grid.astype(np.float32))
        row = last


@dataclass
class WordCounts:
    """Hashed words of some texts: those of row i are at ``at[i]`` to ``at[i + 1]``."""

    at: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordCounts:
        hashes, at = word_hashes(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(at))
        raw, at = text_bytes(texts)
        wide = np.flatnonzero(raw >= 0xE3)  # first bytes of letters of East Asian scripts, among others
        wide = wide[:-1][np.diff(wide) == 3]
        wide = wide[wide + 6 <= len(raw)]
        pairs = np.zeros(len(wide), dtype=np.uint64)
        for k in range(6):
            pairs = pairs << np.uint64(8) | raw[wide + k]
        row = np.searchsorted(at, wide, side="right") - 1
        inside = wide + 6 <= at[row + 1]
        keys, counts = np.unique(np.concatenate([
            owner * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64),
            row[inside] * WORDS + (mix(pairs[inside]) % np.uint64(WORDS)).astype(np.int64)]), return_counts=True)
        return cls(np.searchsorted(keys, np.arange(len(texts) + 1) * WORDS), keys % WORDS, counts)

    @classmethod
    def of_row(cls, words: bytes, counts: bytes) -> WordCounts:
        found = np.frombuffer(words, dtype="<i4")
        return cls(np.array([0, len(found)]), found, np.frombuffer(counts, dtype="<i4"))

    def project(self, rarity: np.ndarray, directions: np.ndarray) -> np.ndarray:
        """Weighted rows of length 1, times ``directions``."""
        out = np.zeros((len(self.at) - 1, directions.shape[1]), dtype=np.float32)
        for row, (low, high) in enumerate(zip(self.at[:-1], self.at[1:], strict=True)):
            if high > low:
                weight = np.sqrt(self.counts[low:high], dtype=np.float32) * rarity[self.words[low:high]]
                out[row] = weight / np.linalg.norm(weight) @ directions[self.words[low:high]]
        return out

    def on_signs(self, rarity: np.ndarray) -> np.ndarray:
        """Weighted rows of length 1 on random directions, without holding those of all words."""
        out = np.zeros((len(self.at) - 1, SIGNS))
        for row, (low, high) in enumerate(zip(self.at[:-1], self.at[1:], strict=True)):
            weight = np.sqrt(self.counts[low:high]) * rarity[self.words[low:high]]
            for part in range(0, high - low, _ROWS):
                out[row] += weight[part:part + _ROWS] @ signs(self.words[low:high][part:part + _ROWS])
            out[row] /= max(np.linalg.norm(weight), 1e-12)
        return out


def signs(words: np.ndarray) -> np.ndarray:
    """One row of -1 and 1 for each hashed word, always the same for a word."""
    drawn = mix(words.astype(np.uint64)[:, None] * np.uint64(SIGNS // 64) + np.arange(SIGNS // 64, dtype=np.uint64))
    return np.unpackbits(drawn.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def word_directions(sample: DataFrame, rarity: np.ndarray) -> np.ndarray:
    """Leading directions of the words of ``sample`` (words, counts: binary), for every hashed word.

    The texts are projected on random signs, and the directions are found among
    those. Every task adds up one small matrix, whatever the length of its texts.
    """
    shared = sample.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SIGNS, SIGNS))
        for batch in batches:
            for words, counts in zip(batch.column(0), batch.column(1), strict=True):
                one = WordCounts.of_row(words.as_py(), counts.as_py()).on_signs(shared.value)
                total += one.T @ one
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    total = np.zeros((SIGNS, SIGNS))
    for row in sample.select("words", "counts").mapInArrow(run, "total binary").toLocalIterator():
        total += np.frombuffer(row["total"]).reshape(SIGNS, SIGNS)
    leading = np.linalg.eigh(total)[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return np.concatenate([signs(np.arange(low, low + 4096)) @ leading for low in range(0, WORDS, 4096)])


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of each hashed word, from the number of all documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, total = np.zeros(WORDS, dtype=np.int64), 0
        for batch in batches:
            have += np.bincount(WordCounts.of(batch.column(0)).words, minlength=WORDS)
            total += len(batch)
        seen = np.flatnonzero(have)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(have[seen], total))], ["word", "n"])

    sums = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    have = np.zeros(WORDS + 1)
    have[sums["word"].to_numpy()] = sums["n"].to_numpy()  # the last place has the number of documents
    return (np.log((1 + have[-1]) / (1 + have[:-1])) + 1).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Labelled vectors in the latent space, with what projects a text there."""

    word_rarity: np.ndarray
    word_directions: np.ndarray
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, word_rarity: np.ndarray, word_directions: np.ndarray, words: np.ndarray,
            features: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        """``words``: the words of the labelled texts on ``word_directions``."""
        rarity = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = _unit(features * rarity)
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        directions = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS], dtype=np.float32)
        model = cls(word_rarity, word_directions, rarity, directions, np.zeros(0), labels.astype(np.float32))
        model.vectors = model.place(words, features)
        return model

    def place(self, words: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Vectors of texts: what their words say, and their shape."""
        return _unit(np.hstack([_unit(words), _unit(_unit(features * self.rarity) @ self.directions)]))

    def score(self, words: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest vectors.

        ``words``: projected on the directions of the model.
        """
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(features), prior)
        cosine = self.place(words, features) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosine, near, axis=1), 0, None).astype(np.float64)
        total = weight.sum(axis=1)
        vote = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-9, vote, prior), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and documents without an id are left out.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [block.astype("<f4").tobytes() for block in text_features(batch.column(1))]
            whole = np.frombuffer(b"".join(blocks), dtype="<f4").reshape(-1, FEATURES)
            found = WordCounts.of(batch.column(1))
            spans = list(zip(found.at[:-1], found.at[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in whole], pa.binary()),
                 *(pa.array([part[a:b].astype("<i4").tobytes() for a, b in spans], pa.binary())
                   for part in (found.words, found.counts))], ["label", "features", "words", "counts"])

    rows = (texts.mapInArrow(run, "label int, features binary, words binary, counts binary")
            .orderBy("features", "words", "counts", "label").limit(max_labelled))  # the bound holds for repeated ids too
    sample = materialise(rows.repartition(SAMPLE_TASKS), "labelled-texts")
    rarity = word_rarity(docs)
    directions = word_directions(sample, rarity)
    shared = docs.sparkSession.sparkContext.broadcast((rarity, directions))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WordCounts.of_row(words.as_py(), counts.as_py()).project(*shared.value).tobytes()
                     for words, counts in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], ["label", "features", "place"])

    placed = sample.mapInArrow(place, "label int, features binary, place binary").toArrow()
    features, places = (np.concatenate([np.zeros(0, "<f4"), *(np.frombuffer(row.as_buffer(), "<f4") for row in placed[c])]).reshape(-1, width)
                        for c, width in (("features", FEATURES), ("place", DIMENSIONS)))
    return NeighbourModel.fit(rarity, directions, places, features, placed["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel, score_col: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and ``score_col``, 0 to 1, higher for better texts.

    A column that already has this name is replaced.
    Null texts count as empty; texts without a word or trigram get the share of label 1
    in the sample. Repeated rows get equal scores; an empty table stays empty.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop(score_col)
    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, low, scores = shared.value, 0, []
            words = WordCounts.of(batch.column(at)).project(model.word_rarity, model.word_directions)
            for block in text_features(batch.column(at)):
                scores.append(model.score(words[low:low + len(block)], block))
                low += len(block)
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, score_col])

    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept apart to measure the model: a quarter, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and keep decision for every document, learnt from the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
