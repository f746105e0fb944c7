"""Groups of near-duplicate texts by an exact n-gram Jaccard join.

Texts and their shingles form a sparse matrix. Its product with its transpose
counts the shingles that two texts share. Only a few columns are needed to
find all links: if two texts are similar enough, they share one of the first
few shingles of each in a common order (the prefix), and how many of these they
share bounds what they can share in all. Texts that share too few of them with
all others together are left out first. Shingles of many texts come last in
that order, so they seldom lie in a prefix.

The product is taken in two steps, since a large group of near copies would
give a pair for each two of its texts. First each column compares its texts
with only one, the text that shares most with others. Then the product is taken
between texts that are not yet connected, in groups of texts of near sizes. Pairs
whose bound reaches the threshold are compared by their whole sets. Texts
with equal sets are one row of the matrix from the start.
"""

from __future__ import annotations

import math
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed, gather, maybe_in, release_memory, slices, texts_of
from ledgerlens.llm.graph import components
from ledgerlens.llm.words import hashed_words, mixed

# The prefix is longer than needed to find a link by this share of a text's
# shingles, so similar texts have at least that share of them in common there.
MARGIN = 0.1
# Shingles in at least this share of all texts come last in the common order.
COMMON_SHARE = 1 / 5000
COMMON = np.uint64(1 << 62)


def shingle_sets(texts: pa.Array, width: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts in a row, and where each text starts, with the end.

    A text with fewer than `width` words has its whole sequence as its only
    shingle. The hashes have 62 bits; those of `common` shingles get one more.
    """
    words, first = hashed_words(texts)
    count = np.diff(first)
    grams = np.zeros(len(words), np.uint64)
    for i in range(width):
        part = words[i:]
        grams[:len(part)] += part * np.uint64(2 * i + 3)
    grams = mixed(grams)
    short = np.flatnonzero((count > 0) & (count < width))
    for text in short:
        value = np.array([count[text]], np.uint64)
        for word in words[first[text]:first[text + 1]]:
            value = mixed(value * np.uint64(33) + word)
        grams[first[text]] = value[0]
    grams >>= np.uint64(2)
    if common is not None and len(common):
        table = np.zeros(1 << 20, bool)
        table[common & np.uint64(table.size - 1)] = True
        maybe = np.flatnonzero(table[grams & np.uint64(table.size - 1)])
        at = np.minimum(np.searchsorted(common, grams[maybe]), len(common) - 1)
        grams[maybe[common[at] == grams[maybe]]] |= COMMON
    keep = np.zeros(len(words), bool)
    for start, n in zip(first[:-1], count, strict=True):
        size = max(min(n, 1), n - width + 1)
        part = grams[start:start + size]
        part.sort()
        keep[start:start + size] = True
        keep[start + 1:start + size] = part[1:] != part[:-1]
    return grams[keep], np.append(0, np.cumsum(keep))[first]


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted shingles that a fixed share of all texts have.

    There are at most a mean text's shingles divided by that share. Counts
    start at two in a batch of texts, so a few may be missed; that costs time, not links.
    """

    def count(batches):
        for batch in batches:
            texts = batch.column(0)
            sets = [shingle_sets(texts[first:last], width)[0] for first, last in slices(texts)]
            grams, n = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            yield pa.record_batch([pa.array(grams[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["gram", "n"])
        release_memory()

    least = max(3, docs.count() * COMMON_SHARE)
    found = (docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("gram").toArrow())
    return np.sort(found["gram"].to_numpy().astype(np.int64).view(np.uint64))


def with_sets(docs: DataFrame, width: int, common: np.ndarray, rest: float) -> DataFrame:
    """row (hash of the shingle set), size, last and shingles of each text, beside its other columns.

    `shingles` is the set's prefix, beyond which less than the share `rest` of it lies, and `last` ends the prefix.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    others = [c for c in docs.columns if c != "text"]

    def build(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, last in slices(texts):
                grams, at = shingle_sets(texts[first:last], width, shared.value)
                size = np.diff(at)
                sums = np.append(np.uint64(0), np.cumsum(mixed(grams), dtype=np.uint64))
                row = mixed(sums[at[1:]] - sums[at[:-1]] + size.astype(np.uint64))
                taken = np.where(size > 0, np.minimum(size, size - beyond(np, size, rest).astype(np.int64)), 0)
                ends = np.append(0, np.cumsum(taken))
                inside = np.arange(ends[-1]) + np.repeat(at[:-1] - ends[:-1], taken)
                part = grams[inside].view(np.int64)
                tail = np.zeros(len(size), np.int64)
                tail[taken > 0] = part[ends[1:][taken > 0] - 1]
                yield pa.record_batch(
                    [*[batch.column(c)[first:last] for c in others], pa.array(row.view(np.int64)), pa.array(size),
                     pa.array(tail), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part))],
                    names=[*others, "row", "size", "last", "shingles"])
        release_memory()

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, "text").mapInArrow(
        build, f"{kept}, row long, size long, last long, shingles array<long>")


def beyond(functions, size, rest: float):
    """Shingles after the prefix of a set of this size, with functions of numpy or Spark."""
    return functions.ceil(size * rest - 1e-9) - (1 if rest else 0)


def reaches(common, size, other, share: float):
    """Whether `common` shared shingles make a Jaccard similarity of at least `share`."""
    return common * (1 + share) >= share * (size + other) - 1e-6


def shingles_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all rows one after another, and how many each row has."""
    lists = rows["shingles"].combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


class ColumnIndex:
    """The holders of each column among some rows of the matrix, those of one component side by side."""

    def __init__(self, rows: pa.Table):
        self.row, self.part, self.size, self.last = (rows[c].to_numpy() for c in ("row", "part", "size", "last"))
        flat, lengths = shingles_of(rows)
        self.columns, code = np.unique(flat, return_inverse=True)
        self.parts, part = np.unique(self.part, return_inverse=True)
        place = code * len(self.parts) + np.repeat(part, lengths)
        order = np.argsort(place)
        self.place = place[order]
        self.holders = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)[order]

    def elsewhere(self, flat: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of two ranges for each column: its holders before and after those of `part`."""
        code = np.minimum(np.searchsorted(self.columns, flat), len(self.columns) - 1)
        known = self.columns[code] == flat
        own = np.searchsorted(self.parts, part)
        has_own = self.parts[np.minimum(own, len(self.parts) - 1)] == part
        first = code * len(self.parts)
        begin, left, right, end = (np.searchsorted(self.place, at) for at in (
            first, first + own, first + own + has_own, first + len(self.parts)))
        return np.stack([begin, right], axis=1), np.stack([left - begin, end - right], axis=1) * known[:, None]

    def similar(self, rows: pa.Table, share: float, members: bool) -> pa.RecordBatch:
        """(a, b) of the rows and those indexed rows of other components that may be similar.

        If the rows are `members` of the index themselves, each pair is given once.
        """
        row, part, size, last = (rows[c].to_numpy() for c in ("row", "part", "size", "last"))
        flat, lengths = shingles_of(rows)
        starts, counts = self.elsewhere(flat, np.repeat(part, lengths))
        later, own_later = (beyond(np, n, share - MARGIN) for n in (self.size, size))
        ends = np.cumsum(lengths)
        found = [np.empty(0, np.int64)]
        for i, (a, b) in enumerate(zip(ends - lengths, ends, strict=True)):
            shared = gather(self.holders, starts[a:b].ravel(), counts[a:b].ravel())
            near, overlap = np.unique(shared, return_counts=True)
            most = overlap + np.where(self.last[near] < last[i], later[near], own_later[i])
            most = np.minimum(most, np.minimum(self.size[near], size[i]))
            others = self.row[near[reaches(most, self.size[near], size[i], share)]]
            found.append(others[others > row[i]] if members else others)
        pairs = [np.repeat(row, [len(x) for x in found[1:]]), np.concatenate(found)]
        return pa.record_batch([pa.array(x) for x in pairs], names=["a", "b"])


def dealt_by_size(rows: DataFrame, share: float, most: int) -> tuple[DataFrame, int]:
    """The rows in groups of about `most` shingles, and the number of groups.

    Similar sets have similar sizes, so rows fall into classes of size, and
    similar ones lie in the same class or in two that follow each other. A
    class has as many groups as it needs. Each row is a member of one group and
    `asks` others, so that any two rows of near sizes meet in just one group.
    """
    width = max(0.1, 0.001 - math.log(share))
    classed = rows.withColumn("class", F.floor(F.log("size") / width).cast("int"))
    groups = {c: math.ceil(n / most) for c, n in classed.groupBy("class").agg(F.sum(F.size("shingles"))).collect()}
    starts = list(accumulate((groups.get(c, 0) for c in range(max(groups, default=0) + 2)), initial=0))
    start, stop, after = (F.get(F.lit(starts), F.col("class") + i) for i in range(3))
    dealt = classed.withColumn("own", (start + F.pmod(F.xxhash64("row"), stop - start)).cast("int")).withColumn(
        "group", F.explode(F.sequence("own", after - 1)))
    return dealt.withColumn("asks", F.col("group") != F.col("own")).drop("own", "class"), max(1, starts[-1])


def cross_pairs(rows: DataFrame, share: float, most: int = 1_000_000) -> DataFrame:
    """Pairs (a, b) of rows that share a column, belong to different components and may be similar.

    A task holds the index of one group of about `most` shingles, whatever the
    size of the data. The rows that ask the group pass by in small batches.
    """

    def pieces(batches):
        for batch in batches:
            group, asks = (batch[c].cast("int64").to_numpy() for c in ("group", "asks"))
            portion = np.cumsum(batch["shingles"].value_lengths().to_numpy().astype(np.int64)) // 200_000
            cuts = np.flatnonzero(np.diff(group) | np.diff(asks) | np.diff(portion)) + 1
            for a, b in pairwise([0, *cuts.tolist(), len(batch)]):
                if b > a:
                    yield int(group[a]), bool(asks[a]), pa.Table.from_batches([batch[a:b]])

    def multiply(batches):
        for _, of_group in groupby(pieces(batches), key=itemgetter(0)):
            index = None
            for asks, some in groupby(of_group, key=itemgetter(1)):
                tables = (table for _, _, table in some)
                if not asks:
                    tables = list(tables)
                    index = ColumnIndex(pa.concat_tables(tables))
                for table in tables:
                    if index:
                        yield index.similar(table, share, members=not asks)
        release_memory()

    dealt, groups = dealt_by_size(checkpointed(rows), share, most)
    return (dealt.repartitionById(groups, "group").sortWithinPartitions("group", "asks")
            .mapInArrow(multiply, "a long, b long"))


def similar_groups(docs: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Groups of texts that are connected by a Jaccard similarity of at least `share`.

    One row per document: doc_id, size (distinct shingles of `width` words, or
    one for a shorter text) and component (the smallest doc_id of its group).
    Words are ASCII-lower-cased. A null text or one without words has size 0
    and is linked with nothing. Rows without a doc_id can connect others, and
    have a null component if no other row is in their group. Repeated rows
    each give a row.
    """
    docs = texts_of(docs).withColumn("key", F.xxhash64("text"))
    common = common_shingles(docs, width)
    sets = checkpointed(with_sets(docs, width, common, share - MARGIN))
    rows = sets.where("size > 0").dropDuplicates(["row"])
    of_column = Window.partitionBy("gram")
    entries = checkpointed(
        rows.select("row", F.explode("shingles").alias("gram"))
        .withColumn("others", F.count("*").over(of_column) - 1).where("others > 0"))
    known = checkpointed(
        entries.groupBy("row").agg(F.sum("others").alias("weight"), F.array_sort(F.collect_list("gram")).alias("shingles"))
        .join(rows.select("row", "size", "last", "key"), "row").where(F.size("shingles") >= F.col("size") * MARGIN - 1e-6))
    entries = checkpointed(entries.join(known.select("row", "weight"), "row").drop("others"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose whole sets are similar."""
        sides = [known.select(*[F.col(c).alias(f"{c}_{s}") for c in known.columns]) for s in "ab"]
        both = pairs.join(sides[0], F.col("a") == F.col("row_a")).join(sides[1], F.col("b") == F.col("row_b"))
        later = [beyond(F, F.col(f"size_{s}"), share - MARGIN) for s in "ab"]
        most = F.size(F.array_intersect("shingles_a", "shingles_b")) + F.when(
            F.col("last_a") < F.col("last_b"), later[0]).otherwise(later[1])
        both = checkpointed(both.where(reaches(F.least(most, "size_a", "size_b"), F.col("size_a"), F.col("size_b"), share))
                            .select("a", "b", "key_a", "key_b"))
        keys = both.select(F.explode(F.array("key_a", "key_b")).alias("key")).distinct()
        texts = maybe_in(docs.select("key", "text"), keys, "key").join(keys, "key").dropDuplicates(["key"])
        whole = checkpointed(with_sets(texts, width, common, 0.0).select("key", "shingles"))
        left, right = (whole.select(F.col("key").alias(f"key_{s}"), F.col("shingles").alias(s * 2)) for s in "ab")
        shared = F.size(F.array_intersect("aa", "bb"))
        return both.join(left, "key_a").join(right, "key_b").where(
            reaches(shared, F.size("aa"), F.size("bb"), share)).select("a", "b")

    centre = entries.groupBy("gram").agg(F.max(F.struct("weight", "row"))["row"].alias("centre"))
    stars = components(linked(
        entries.join(centre, "gram").where("row <> centre")
        .select(F.least("row", "centre").alias("a"), F.greatest("row", "centre").alias("b")).distinct()))
    placed = entries.join(stars.withColumnRenamed("node", "row"), "row", "left").select(
        "gram", "row", F.coalesce("label", "row").alias("part"))
    open_columns = placed.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")) \
        .where("low <> high").select("gram")
    still_open = placed.join(open_columns, "gram").groupBy("row").agg(
        F.first("part").alias("part"), F.array_sort(F.collect_list("gram")).alias("shingles"))
    still_open = still_open.join(known.select("row", "size", "last"), "row").where(
        F.size("shingles") >= F.col("size") * MARGIN - 1e-6)
    others = linked(cross_pairs(still_open, share))
    groups = components(others.union(stars.select("node", "label"))).withColumnRenamed("node", "row")

    ids = sets.where("size > 0").groupBy("row").agg(F.min("doc_id").alias("least"))
    ids = checkpointed(ids.join(groups, "row", "left").select("row", "least", F.coalesce("label", "row").alias("label")))
    smallest = ids.groupBy("label").agg(F.min("least").alias("component"))
    named = ids.join(smallest, "label").select("row", "component")
    return sets.select("doc_id", "row", "size").join(named, "row", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component"))
