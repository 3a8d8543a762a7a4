"""Word-piece token counts in time linear in the text, without building the pieces.

Greedy longest-match tokenising looks for the longest vocabulary piece at the
start of what is left of a word. A trie of all pieces gives the same count in
one pass: where a byte has no branch, the automaton follows a failure link to
the state that the greedy method would have reached, and adds the number of
pieces it would have finished on the way, both worked out beforehand.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.storage import bound_batches
from farewise.sources.tables import read_table

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Added to the count of a word that the vocabulary can't build: one token, one unknown.
_UNKNOWN = (1 << 40) + 1


class PieceCounter(dict):
    """Pieces of each word, looked up or counted at first use.

    ``first`` are the pieces that may begin a word, ``later`` those that may
    follow. A word that they can't build counts as one unknown token.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]) -> None:
        super().__init__()
        self.branches: dict[int, int] = {}  # state * 256 + byte -> state
        self.fallback: list[int | None] = [None, None]
        self.finished = [0, 0]
        whole = set()
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                state = root
                for byte in piece:
                    state = self.branches.setdefault(state * 256 + byte, len(self.fallback))
                    if state == len(self.fallback):
                        self.fallback.append(None)
                        self.finished.append(0)
                if piece:
                    whole.add(state)
        self._link(whole)

    def _link(self, whole: set[int]) -> None:
        children: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.branches.items():
            children.setdefault(key >> 8, []).append((key & 255, state))
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for byte, state in children.get(parent, ()):
                queue.append(state)
                if state in whole:
                    self.fallback[state], self.finished[state] = 1, 1
                    continue
                back, count = self.fallback[parent], self.finished[parent]
                while back is not None and back * 256 + byte not in self.branches:
                    count += self.finished[back]
                    back = self.fallback[back]
                if back is not None:
                    self.fallback[state], self.finished[state] = self.branches[back * 256 + byte], count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self.count(word)
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        branches, fallback, finished = self.branches, self.fallback, self.finished
        state, count = 0, 0
        for byte in word:
            while (after := branches.get(state * 256 + byte)) is None:
                count += finished[state]
                state = fallback[state]
                if state is None:
                    return _UNKNOWN
            state = after
        while state != 1:
            count += finished[state]
            state = fallback[state]
            if state is None:
                return _UNKNOWN
        return count


def read_pieces(ranks_file: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces that begin and that continue words, from a byte-level rank file.

    Tokens with a leading space begin words. Single bytes may stand anywhere, so
    every word can be built.
    """
    with open(ranks_file, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines]
    single = [bytes([b]) for b in range(256)]
    return [t[1:] for t in tokens if t[:1] == b" "] + single, [t for t in tokens if t[:1] != b" "] + single


def count_tokens(docs: DataFrame, first: list[bytes], later: list[bytes], id_col: str = "doc_id") -> DataFrame:
    """Per row: id, n_words, n_tokens and n_unknown (words the vocabulary can't build).

    Words are separated by ASCII white space. Null and empty texts have no words
    and no tokens. Repeated rows are counted each; other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast((first, later))
    rows = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(*vocabulary.value)
        for batch in batches:
            words, sums = [], []
            for text in batch.column(1).cast(pa.binary()):
                found = (text.as_py() or b"").split()
                words.append(len(found))
                sums.append(sum(map(pieces.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array([s & (1 << 40) - 1 for s in sums], pa.int64()),
                 pa.array([s >> 40 for s in sums], pa.int64())], ["id", "n_words", "n_tokens", "n_unknown"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_tokens long, n_unknown long").withColumnRenamed("id", id_col)


def token_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document, for budgets and length statistics."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(read_table(spark, sf_dir, "documents"), *pieces)
