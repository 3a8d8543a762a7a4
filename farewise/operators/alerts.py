"""Match many saved searches with the stored offers at once.

Comparing every search with every offer would cost their product. Instead:

1. text conditions are matched once for each distinct place, continent and
   carrier text of the offers, and once for all searches that set the same conditions;
2. offers are grouped by the columns that searches set conditions on (a group for
   each combination that occurs), so that a search finds its offers by equality.
   A group is known by two short hashes of these columns;
3. a group with very many offers or searches is cut into blocks of bounded size.
   A task answers the searches of many groups together: offers sorted by group and
   price, and sorted runs of update times that double in length.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.session import new_work_dir

#: Offers in one block, and searches that are compared with a block at once.
BLOCK_ROWS, PART_ROWS = 1 << 17, 1 << 18
#: What a search may set, and the offer columns each condition reads.
CONDITIONS = {"destination": ["destination", "city", "country"], "continent": ["continent"], "carrier": ["carrier"],
              "trip_type": ["trip_type"], "stops": ["stops"]}
_TEXTS = ("destination", "continent", "carrier")
_NO_TIME = np.iinfo(np.int64).min


def contains_condition(text: Column) -> Column:
    """LIKE pattern for "contains ``text``"; a backslash makes the next character an ordinary one."""
    pattern = F.concat(F.lit("%"), text, F.lit("%"))
    return F.regexp_replace(pattern, r"\G((?:[^\\]|\\[%_\\])*)\\([^%_\\])", "$1$2")


def _matched_texts(asked: DataFrame, offers: DataFrame, condition: str) -> DataFrame:
    """(condition text, value struct) for each distinct text that searches ask for and offers have."""
    columns = CONDITIONS[condition]
    text = F.col(condition)
    patterns = asked.where(text.isNotNull()).select(text.alias("asked")).distinct().select(
        "asked", contains_condition(F.col("asked")).alias("pattern"), F.col("asked").rlike(r"[%_\\]").alias("wild"))
    values = offers.select(F.struct(*columns).alias("value")).distinct()

    def fits(value: Column) -> Column:  # most texts have no wildcards and need no pattern
        plain = F.contains(F.lower(value), F.lower("asked"))
        return F.coalesce(F.when(F.col("wild"), F.ilike(value, F.col("pattern"))).otherwise(plain), F.lit(False))

    return patterns.join(values, reduce(lambda a, b: a | b, (fits(F.col("value")[c]) for c in columns))).select("asked", "value")


def _value_hash(values: list[Column]) -> Column:
    """A number for the values; where they are null counts too."""
    return F.xxhash64(*(part for v in values for part in (v.isNull(), v)))


def _group_hashes(conditions: list[Column]) -> list[Column]:
    """The two hashes ``k1`` and ``k2`` that stand for a group of offers."""
    return [F.xxhash64("mask", "origin", *conditions).alias("k1"), F.hash("mask", "origin", *conditions).alias("k2")]


def _newer(updated: np.ndarray, ends: np.ndarray, since: np.ndarray) -> np.ndarray:
    """How many of ``updated[:end]`` are above ``since``, for each pair of ``ends`` and ``since``."""
    times = np.unique(updated)
    rank = np.searchsorted(times, updated)
    least = np.searchsorted(times, since, side="right")  # ranks from here on are newer
    found, span, places = np.zeros(len(ends), dtype=np.int64), len(times) + 1, np.arange(len(rank))
    for level in range(int(ends.max(initial=0)).bit_length()):
        size = 1 << level  # the prefix is a sum of runs, one for each bit of its length
        first = places // size * span
        runs = np.sort(first + rank, kind="stable")  # merges the sorted runs of the level before
        rank = runs - first
        asks = np.flatnonzero(ends >> level & 1)
        if len(asks):
            run = (ends[asks] >> (level + 1)) << 1
            found[asks] += (run + 1) * size - np.searchsorted(runs, run * span + least[asks])
    return found


def _group_numbers(*tables: pa.Table) -> list[np.ndarray]:
    """Numbers 0, 1, ... of the groups of each table's rows, the same for equal hashes."""
    k1, k2 = (np.concatenate([t[k].to_numpy() for t in tables]) for k in ("k1", "k2"))
    order = np.lexsort((k2, k1))
    starts = (np.diff(k1[order]) != 0) | (np.diff(k2[order]) != 0)
    numbers = np.zeros(len(order), dtype=np.int64)
    numbers[order[1:]] = np.cumsum(starts)
    return np.split(numbers, np.cumsum([t.num_rows for t in tables])[:-1])


def _answer(offers: pa.Table, searches: pa.Table) -> pa.Table:
    """Counts and cheapest new offer in its group, for each search."""
    group, asked = _group_numbers(offers, searches)
    cents, ids, updated = (offers[c].to_numpy() for c in ("cents", "id", "updated"))
    order = np.lexsort((ids, cents, group))
    group, cents, ids, updated = group[order], cents[order], ids[order], updated[order]
    most, since = searches["most"].to_numpy(), searches["since"].to_numpy()
    prices, times = np.unique(cents), np.unique(updated)
    begins = np.searchsorted(group, asked)
    by_price = group * (len(prices) + 1) + np.searchsorted(prices, cents)
    ends = np.searchsorted(by_price, asked * (len(prices) + 1) + np.searchsorted(prices, most, side="right"))
    # The latest time so far starts anew with each group, as a later group has a higher number.
    newest = np.maximum.accumulate(group * (len(times) + 1) + np.searchsorted(times, updated)) if len(group) else group
    first = np.searchsorted(newest, asked * (len(times) + 1) + np.searchsorted(times, since, side="right"))
    some = first < ends
    at = np.where(some, first, 0)
    before, until = np.split(_newer(updated, np.concatenate([begins, ends]), np.concatenate([since, since])), 2)
    return pa.table({
        "search_id": searches["search_id"], "matches": (ends - begins).astype(np.int64), "new_matches": until - before,
        "cents": pa.array(cents[at] if len(cents) else at, mask=~some), "offer_id": pa.array(ids[at] if len(ids) else at, mask=~some)})


def fare_alerts(searches: DataFrame, offers: DataFrame, block_rows: int = BLOCK_ROWS, part_rows: int = PART_ROWS) -> DataFrame:
    """Per saved search: matching offers, those updated since its last alert, and the cheapest of these.

    Offers without a price match nothing. A search without matches has counts of 0.
    """
    spark = offers.sparkSession
    path = new_work_dir(spark, "alert-groups")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = {c: F.nullif(F.col(c), F.lit("")) for c in (*_TEXTS, "trip_type")}
    asked = searches.select("search_id", "origin", F.col("stops").cast("long").alias("stops"),
                            *(F.lower(v).alias(c) for c, v in texts.items() if c in _TEXTS), texts["trip_type"].alias("trip_type"),
                            F.coalesce((F.col("price_max") * 100).cast("long"), F.lit((1 << 63) - 1)).alias("most"),
                            F.coalesce(F.unix_micros("notified_at"), F.lit(_NO_TIME)).alias("since"))
    asked = asked.withColumn("mask", sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(CONDITIONS)), F.lit(0)))
    asked = asked.select("search_id", "most", "since", F.struct("mask", "origin", *CONDITIONS).alias("ask"))
    priced = offers.where(F.col("price").isNotNull()).withColumn("stops", F.col("stops").cast("long"))

    asks = asked.select("ask").distinct().select("ask", "ask.*")
    wanted = asks
    for c in _TEXTS:
        found = _matched_texts(asks, priced, c).select(F.col("asked").alias(c), F.col("value").alias(f"{c}_value"))
        wanted = wanted.join(found, c, "left").where(F.col(c).isNull() | F.col(f"{c}_value").isNotNull())
    own = [F.when(F.col(c).isNotNull(), _value_hash([F.col(f"{c}_value")[x] for x in columns] if c in _TEXTS else [F.col(c)]))
           for c, columns in CONDITIONS.items()]
    wanted = stored(wanted.select("ask", *_group_hashes(own)), "wanted")

    masks = [row["mask"] for row in wanted.select("ask.mask").distinct().collect()]  # at most one for each set of conditions
    theirs = [F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col(f"{c}_hash")) for i, c in enumerate(CONDITIONS)]
    grouped = (priced.select("id", "origin", (F.col("price") * 100).cast("long").alias("cents"),
                             F.coalesce(F.unix_micros("updated_at"), F.lit((1 << 63) - 1)).alias("updated"),
                             *(_value_hash([F.col(x) for x in columns]).alias(f"{c}_hash") for c, columns in CONDITIONS.items()))
               .withColumn("mask", F.explode(F.array(*map(F.lit, masks)) if masks else F.array().cast("array<int>")))
               .select(*_group_hashes(theirs), "id", "cents", "updated"))
    key = ["k1", "k2"]
    placed = stored(grouped.join(wanted.select(*key).distinct(), key, "left_semi"), "offers")
    sizes = placed.groupBy(*key).agg(F.count("*").alias("offers"))
    asking = stored(asked.join(wanted.join(sizes, key, "left_semi"), "ask").select(*key, "search_id", "most", "since"), "searches")

    cuts = (sizes.join(asking.groupBy(*key).agg(F.count("*").alias("searches")), key)
            .select(*key, F.ceil(F.col("offers") / block_rows).cast("int").alias("blocks"), F.ceil(F.col("searches") / part_rows).cast("int").alias("parts"))
            .where("blocks > 1 or parts > 1"))
    cuts = stored(cuts, "cuts")  # a row for at least so many offers or searches, so it is small
    pieces = cuts.agg(F.sum(F.col("blocks").cast("long") * F.col("parts"))).first()[0] or 0
    tasks = 1 + pieces + placed.count() // block_rows + asking.count() // part_rows

    def dealt(rows: DataFrame, name: str, hashed: str, repeated: str) -> DataFrame:
        """Rows with the task that gets them: one block (part) each, and every part (block)."""
        cut = rows.join(F.broadcast(cuts), key, "left").fillna(1, ["blocks", "parts"])
        cut = cut.withColumn("own", F.pmod(F.xxhash64(name), hashed) + 1).withColumn("other", F.explode(F.sequence(F.lit(1).cast("long"), F.col(repeated).cast("long"))))
        block, part = ("own", "other") if hashed == "blocks" else ("other", "own")
        return (cut.withColumn("k1", F.xxhash64("k1", block, part)).drop("blocks", "parts", "own", "other")
                .withColumn("task", F.pmod(F.xxhash64(*key), F.lit(tasks))))

    answers = (dealt(placed, "id", "blocks", "parts").groupBy("task").cogroup(dealt(asking, "search_id", "parts", "blocks").groupBy("task"))
               .applyInArrow(_answer, "search_id long, matches long, new_matches long, cents long, offer_id long"))
    best = F.min(F.when(F.col("offer_id").isNotNull(), F.struct("cents", "offer_id")))
    totals = answers.groupBy("search_id").agg(F.sum("matches").alias("matches"), F.sum("new_matches").alias("new_matches"), best.alias("best"))
    return searches.select("search_id").join(totals, "search_id", "left").select(
        "search_id", F.coalesce("matches", F.lit(0)).alias("matches"), F.coalesce("new_matches", F.lit(0)).alias("new_matches"),
        F.col("best.offer_id").alias("offer_id"), (F.col("best.cents").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("price"))


def search_suggestions(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """For searches without any match: each condition that, left out alone, finds offers, with count and cheapest.

    Every such search is asked again once for each condition it sets, all of them together.
    """
    spark = searches.sparkSession
    path = new_work_dir(spark, "relaxed-searches")
    columns = [*CONDITIONS, "price_max"]
    unmatched = fare_alerts(searches, offers).where("matches = 0").select("search_id")
    is_set = {c: F.col(c).isNotNull() & (F.col(c) != "" if c in (*_TEXTS, "trip_type") else F.lit(True)) for c in columns}
    dropped = F.explode(F.array_compact(F.array(*(F.when(is_set[c], F.lit(c)) for c in columns))))
    (searches.join(unmatched, "search_id", "left_semi").withColumn("dropped", dropped)
     .select(F.col("search_id").alias("asked_by"), "dropped", "origin", F.lit(None).cast("timestamp").alias("notified_at"),
             *(F.when(F.col("dropped") != c, F.col(c)).alias(c) for c in columns), F.monotonically_increasing_id().alias("search_id"))
     .write.parquet(path))  # stored, so that the new numbers stay the same
    relaxed = spark.read.parquet(path)
    return (fare_alerts(relaxed, offers).where("matches > 0").join(relaxed.select("search_id", "asked_by", "dropped"), "search_id")
            .select(F.col("asked_by").alias("search_id"), "dropped", "matches", "offer_id", "price"))
