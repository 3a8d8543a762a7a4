"""Near-duplicate texts: an exact Jaccard join on word shingles.

Two texts link when their sets of word shingles overlap enough. The join finds
every such pair without listing the pairs of a group of copies:

1. Equal sets are one class and are compared once.
2. Similar sets share some of their first shingles in any fixed order. Texts that
   share too few there with texts of other classes are done.
3. The others are grouped by shared rare shingles, and large groups are cut into
   blocks. Each task indexes one block and searches it for the sets of another:
   short posting lists are merged, long ones are only probed for the sets that
   can still reach the required overlap.
4. Tasks return which sets belong together, not the pairs, and connected
   components join the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.components import connected_components
from farewise.llm.storage import bound_batches, materialise
from farewise.llm.words import mix, windows, word_hashes
from farewise.sources.tables import read_table

#: One in so many shingles of a set must be shared among its first ones.
EXTRA_SHARE = 16
#: Shingles in one block of a group: what a task indexes at once.
BLOCK_SHINGLES = 400_000
#: How many posting lists are probed rather than merged; more for higher thresholds.
PROBE_WEIGHT = 0.02


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of all runs of so many words, per text; of all words if there are fewer."""
    hashes, at = word_hashes(texts)
    runs = windows(hashes, tuple(range(words)))
    for first, last in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if last - first >= words:
            yield np.unique(runs[first:last - words + 1])
        elif last > first:
            yield windows(hashes[first:last], tuple(range(last - first)))
        else:
            yield hashes[:0]


def _needed(n: Column, percent: int) -> Column:
    """Least overlap of a set of ``n`` with any similar one."""
    return F.ceil(n * percent / 100).cast("long")


def _profiles(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: id, set size n, two checksums of the set, and its first shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, heads = [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                size = len(found)
                n.append(size)
                a.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
                b.append(int(mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)))
                heads.append(found[:size + -(-size * percent // 100) * -1 + max(1, size // EXTRA_SHARE)].view(np.int64))
            lengths = np.cumsum([0, *map(len, heads)], dtype=np.int32)
            head = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate([*heads, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                                              pa.array(b, pa.int64()), head], ["id", "n", "a", "b", "head"])

    return rows.mapInArrow(run, "id long, n long, a long, b long, head array<long>")


def _sets(rows: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return rows.mapInArrow(run, "id long, shingles array<long>")


def _with_partners(profiles: DataFrame, percent: int) -> DataFrame:
    """Ids of texts that share enough first shingles with texts of other classes."""
    heads = profiles.select("id", "n", "a", F.explode("head").alias("shingle"))
    shared = materialise(heads.groupBy("shingle").agg(F.min("a").alias("low"), F.max("a").alias("high"))
                         .where("low < high").select("shingle"), "shared-shingles")
    least = F.greatest(F.lit(1), F.floor(_needed(F.col("n"), percent) / EXTRA_SHARE))
    return (heads.select("id", "n", "shingle").join(shared, "shingle").groupBy("id", "n").count()
            .where(F.col("count") >= least).select("id"))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, grp) such that similar sets are in one group.

    Similar sets share one of their rarest shingles: as many as one of them may
    lack, and one more. Shingles of a single set come first in that order.
    """
    rows = sets.select("id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    counts = materialise(rows.groupBy("shingle").count().where("count > 1"), "shingle-counts")
    shared = (rows.join(counts, "shingle").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("common")))
    room = F.col("n") - _needed(F.col("n"), percent) + 1 - (F.col("n") - F.size("common"))
    rare = materialise(shared.withColumn("room", room.cast("int")).where("room > 0")
                       .select("id", "n", F.explode(F.slice("common", 1, F.col("room"))["shingle"]).alias("shingle")), "rare-shingles")
    first = materialise(rare.groupBy("shingle").agg(F.min("id").alias("b"), F.max("id").alias("last"))
                        .where("b < last").select("shingle", "b"), "first-holders")
    together = rare.join(first, "shingle").select(F.col("id").alias("a"), "b").distinct()
    groups = connected_components(materialise(together, "groups"))
    return groups.join(rare.select("id", "n").distinct(), groups["node"] == F.col("id")).select("id", "n", F.col("component").alias("grp"))


def _tasks(groups: DataFrame) -> DataFrame:
    """(id, grp, a, b, side): where each set is indexed (side 0), searched for (1), or both (2).

    A large group is cut into blocks by a hash of the id, and every two blocks
    meet in one task. Small groups share tasks.
    """
    sizes = materialise(groups.groupBy("grp").agg(F.sum("n").alias("size")), "group-sizes")
    small = sizes.where(F.col("size") <= BLOCK_SHINGLES).agg(F.sum("size")).first()[0] or 0
    shared = F.pmod(F.xxhash64("grp"), F.lit(1 + small // BLOCK_SHINGLES))
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cut = groups.join(sizes, "grp").withColumns({"blocks": blocks, "own": own}).withColumn(
        "grp", F.when(F.col("blocks") > 1, F.col("grp")).otherwise(-1 - shared))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return cut.select("id", "grp", "own", F.col("blocks") > 1, other).select(
        "id", "grp", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"))


class PostingLists:
    """Which of some sets hold each shingle, for searches by required overlap."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        flat = np.concatenate([*sets, np.zeros(0, np.int64)])
        order = np.argsort(flat, kind="stable")  # holders stay in ascending order
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(flat))

    def similar(self, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose Jaccard similarity with ``wanted`` is at least ``percent``."""
        needed = -(-len(wanted) * percent // 100)
        place = np.minimum(np.searchsorted(self.shingles, wanted), len(self.shingles) - 1)
        place = place[self.shingles[place] == wanted]
        if len(place) < needed:
            return place[:0]
        starts, ends = self.starts[place], self.ends[place]
        lengths = ends - starts
        by_length = np.argsort(lengths)
        probed = min(needed - 1, int(needed / (PROBE_WEIGHT * np.log2(lengths.max() + 1) * needed + 1)))
        merged, long = by_length[:len(place) - probed], by_length[len(place) - probed:]
        size = lengths[merged]
        steps = np.arange(size.sum()) + np.repeat(starts[merged] - np.cumsum(size) + size, size)
        counts = np.bincount(self.holders[steps], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= needed - probed)
        overlap = counts[found]
        for k in long:
            holders = self.holders[starts[k]:ends[k]]
            overlap = overlap + (holders[np.minimum(np.searchsorted(holders, found), len(holders) - 1)] == found)
        union = len(wanted) + self.sizes[found] - overlap
        return found[100 * overlap >= percent * union]


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        at, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        sets = [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        indexed = np.flatnonzero(side != 1)
        group = np.arange(len(ids))  # the least row number of what each row is joined with
        if len(indexed):
            lists = PostingLists([sets[i] for i in indexed])
            for row in np.flatnonzero(side != 0):
                roots = np.unique(group[np.append(indexed[lists.similar(sets[row], percent)], row)])
                if len(roots) > 1:
                    group[np.isin(group, roots)] = roots[0]
        joined = group != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[group[joined]]})

    return run


def link_texts(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """One row per text: id, n_shingles and component_id, the smallest id that links reach.

    Texts link when 100 * overlap >= ``percent`` * union of their sets of runs of
    ``words`` words; a shorter text has all its words as its one run. Letters A to
    Z count as lower case. Null texts and those without words link with nothing.
    Rows that repeat an id share their links; rows without an id are not linked
    and have no component. Ids are integers; other columns are ignored.
    Shingles are compared by 64-bit hashes.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    profiles = materialise(_profiles(rows, words, percent), "text-profiles")
    known = profiles.where("id is not null and n > 0")
    same = ["n", "a", "b"]
    copies = materialise(known.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last"))
                         .where("first < last").drop("last"), "text-copies")
    partnered = materialise(_with_partners(known, percent), "partnered-texts")
    classes = (known.select("id", *same).join(partnered, "id", "left_semi").join(copies, same, "left")
               .select(F.coalesce("first", "id").alias("id")).distinct())
    sets = materialise(_sets(rows.join(materialise(classes, "text-classes"), "id", "left_semi"), words), "shingle-sets")
    tasks = _tasks(materialise(_groups(sets, percent), "text-groups"))
    links = materialise(sets.join(materialise(tasks, "search-tasks"), "id").select("grp", F.col("a").alias("i"), F.col("b").alias("j"), "side", "id", "shingles")
                        .groupBy("grp", "i", "j").applyInArrow(_search(percent), "a long, b long"), "text-links")
    components = materialise(connected_components(links), "text-components")
    node = F.coalesce("first", "id")
    return (profiles.select("id", *same).join(copies, same, "left").withColumn("node", node)
            .join(components, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")))


def first_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the smallest id of each component; rows without an id stay."""
    linked = link_texts(docs, words, percent, id_col)
    others = materialise(linked.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct(), "repeated-texts")
    return docs.join(others, id_col, "left_anti").select(*docs.columns)


def near_texts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words at a similarity of 0.85."""
    return link_texts(read_table(spark, sf_dir, "documents"), words=4, percent=85)
