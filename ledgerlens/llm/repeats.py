"""Removing byte strings that repeat anywhere in a corpus.

A repeated string of `length` bytes shows in a suffix array as two neighbours
with a common prefix of that length. To sort every suffix of a corpus is too
much, so the order is induced from a sample. Each window of `length` bytes has
an anchor, the first of its smallest k-gram hashes, which depends on nothing but
its content: equal windows have their anchors in the same place. Only suffixes at
anchors are sorted, with the length of the prefix that each shares with the
one before. The suffixes that start further left are then put in order one byte
at a time: a stable sort by the byte in front keeps the order of what follows.

Spark's external sort brings the anchors with the same k-gram together, so a shard
is a run of such groups. Its suffixes lie in a file that is mapped into memory.
A k-gram with too many different surroundings for one task is searched by the
hashes of its windows instead, which Spark counts in all tasks.

Passages of a number of words are found the same way, in texts whose words are
replaced by hashes of equal size, so that equal words make equal windows.
"""

from __future__ import annotations

from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, checkpointed, gather, maybe_in, release_memory, slices
from ledgerlens.llm.words import CASED_WORDS, hashed_words, mixed, powers, text_bytes, word_bounds

SHARD_ROWS = 40_000
SHARD_BYTES = 16_000_000
# Most different surroundings of one k-gram whose suffixes are sorted.
CROWD = 10_000
# Size of a word's hash in a text that is searched by words.
WORD_BYTES = 8


def searched_bytes(texts: pa.Array, by_words: bool) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes or word hashes of all texts in a row, and where each text starts, with the end."""
    if not by_words:
        return text_bytes(texts)
    hashes, first = hashed_words(texts, CASED_WORDS)
    return hashes.tobytes(), first * WORD_BYTES


def word_spans(text: pa.Array, spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Byte ranges of a text for spans of its word hashes, each with the white space behind it.

    Only windows that start at a word count.
    """
    data, at = text_bytes(text)
    starts = np.append(word_bounds(data.translate(CASED_WORDS), at)[0], len(data))
    whole = [(-(-start // WORD_BYTES), (stop - length) // WORD_BYTES) for start, stop in spans]
    return [(int(starts[a]), int(starts[b + length // WORD_BYTES])) for a, b in whole if a <= b]


def find_anchors(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each run of windows with one anchor: (text, k-gram hash, content hash, anchor, first and last window start).

    `raw` holds the bytes or the word hashes of all texts, and a window has
    `length` of them. Positions count from the start of the text. Runs with equal
    content hashes have the same content and the anchor in the same place.
    """
    size = length // 4
    windows = np.maximum(np.diff(at) - length + 1, 0)
    if not windows.sum():
        return tuple(np.empty(0, np.int64) for _ in range(6))
    forward, backward = powers(1 << max(20, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * forward[:len(raw)], out=sums[1:])
    hashes = mixed((sums[size:] - sums[:-size]) * backward[:len(raw) - size + 1])
    # The upper half of the hash decides, then the position.
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    span = length - size + 1
    blocks = np.full(-(-len(ranked) // span) * span, np.uint64(2 ** 64 - 1))
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    text = np.repeat(np.arange(len(windows)), windows)
    start = np.arange(len(text)) + np.repeat(at[:-1] - np.cumsum(windows) + windows, windows)
    anchor = (np.minimum(behind[start], ahead[start + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(text)) - 1
    text, anchor, first, last = text[first], anchor[first], start[first], start[last]
    content = mixed((sums[last + length] - sums[first]) * backward[first])
    content = mixed(content + ((anchor - first) * length * 2 + last - first).astype(np.uint64))
    begin = at[text]
    return (text, hashes[anchor].view(np.int64), content.view(np.int64), anchor - begin, first - begin, last - begin)


class RangeMinimum:
    """Smallest of any range of values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            step, top = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(top[:-step], top[step:]))

    def between(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        level = np.frexp(stop - first)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for i in np.unique(level):
            mine = level == i
            out[mine] = np.minimum(self.levels[i][first[mine]], self.levels[i][stop[mine] - (1 << int(i))])
        return out


def repeated_windows(gram: np.ndarray, before: np.ndarray, least: np.ndarray, context: pa.Array,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, smallest and largest distance) of runs of windows that occur in another row.

    A window lies `distance` bytes before its row's anchor. Rows have windows at
    the distances `least` to `before`, and their context holds the bytes of all.
    """
    flat, at = text_bytes(context)
    flat = np.frombuffer(flat, np.uint8)
    sizes = np.diff(at) - before
    with TemporaryFile() as file:
        right = np.memmap(file, np.uint8, "w+", shape=(len(gram), 8 + length))
        right[:, :8] = gram.astype(">i8").view(np.uint8).reshape(-1, 8)
        inside = np.arange(length) < sizes[:, None]
        right[:, 8:][inside] = gather(flat, at[:-1] + before, np.minimum(sizes, length))
        order = np.argsort(right.view(f"S{8 + length}").ravel(), kind="stable")
        common = np.zeros(len(order), np.int16 if length < 1 << 15 else np.int64)
        for i in range(1, len(order), 10_000):
            part = order[i - 1:i + 10_000]
            differs = right[part[1:]] != right[part[:-1]]
            common[i:i + len(part) - 1] = np.where(differs.any(axis=1), differs.argmax(axis=1), 8 + length) - 8
        del right
    smallest = RangeMinimum(common)
    found = np.zeros((len(order), int(before.max()) + 2), bool)
    # Suffixes in order, as ranks among the anchors, and the group with the same bytes in front.
    here = np.arange(len(order))
    group = np.cumsum(common < 0)
    for distance in range(int(before.max()) + 1):
        reached = before[order[here]] >= distance
        here, group = here[reached], group[reached]
        open_ = least[order[here]] <= distance
        rank, own = here[open_], group[open_]
        near = np.flatnonzero(own[1:] == own[:-1])
        near = near[smallest.between(rank[near] + 1, rank[near + 1] + 1) >= length - distance]
        found[order[rank[near]], distance] = found[order[rank[near + 1]], distance] = True
        further = before[order[here]] > distance
        here, group = here[further], group[further]
        if not len(here):
            break
        row = order[here]
        key = group * 256 + flat[at[row] + before[row] - distance - 1]
        moved = np.argsort(key, kind="stable")
        here, key = here[moved], key[moved]
        fresh = np.append(True, key[1:] != key[:-1])
        # A suffix that is alone in its group has no equal further left either.
        alone = fresh & np.append(fresh[1:], True)
        here, group = here[~alone], np.cumsum(fresh)[~alone]
    edges = np.diff(found.astype(np.int8), axis=1, prepend=0)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def repeated_spans(contexts: DataFrame, length: int) -> DataFrame:
    """key, start and stop of byte ranges that repeated windows cover."""

    def search(table: pa.Table) -> pa.RecordBatch:
        gram, anchor, first, last = (table[c].to_numpy() for c in ("gram", "anchor", "first", "last"))
        row, near, far = repeated_windows(gram, anchor - first, anchor - last,
                                          table["context"].combine_chunks().cast(pa.large_binary()), length)
        return pa.record_batch([table["key"].combine_chunks().take(pa.array(row)), pa.array(anchor[row] - far),
                                pa.array(anchor[row] - near + length)], names=["key", "start", "stop"])

    def shards(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= SHARD_ROWS:
                table = pa.Table.from_batches(waiting)
                cuts = np.flatnonzero(np.diff(table["gram"].to_numpy())) + 1
                if len(cuts):
                    yield search(table.slice(0, int(cuts[-1])))
                    waiting = table.slice(int(cuts[-1])).to_batches()
                    size = sum(b.num_rows for b in waiting)
        if size:
            yield search(pa.Table.from_batches(waiting))
        release_memory()

    return (contexts.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(shards, "key long, start long, stop long"))


def repeated_hashes(contexts: DataFrame, length: int, step: int) -> DataFrame:
    """key, start and stop of the windows that occur again, by hash; windows start at multiples of `step`."""

    def hashed(batches):
        for batch in batches:
            for a, b in slices(batch.column("context")):
                part = batch.slice(a, b - a)
                flat, at = text_bytes(part.column("context"))
                raw = np.frombuffer(flat, np.uint8)
                forward, backward = powers(1 << max(20, len(raw).bit_length()))
                sums = np.zeros(len(raw) + 1, np.uint64)
                np.cumsum((raw + np.uint64(1)) * forward[:len(raw)], out=sums[1:])
                first = part.column("first").to_numpy()
                windows = part.column("last").to_numpy() - first + 1
                row = np.repeat(np.arange(len(first)), windows)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                wanted = (first[row] + inside) % step == 0
                row, inside = row[wanted], inside[wanted]
                begin = at[row] + inside
                window = mixed((sums[begin + length] - sums[begin]) * backward[begin])
                rows = pa.array(row)
                yield pa.record_batch([part.column("key").take(rows), part.column("gram").take(rows),
                                       pa.array(window.view(np.int64)), pa.array(first[row] + inside)],
                                      names=["key", "gram", "window", "start"])
        release_memory()

    windows = contexts.mapInArrow(hashed, "key long, gram long, window long, start long")
    again = windows.groupBy("gram", "window").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(again, ["gram", "window"], "left_semi").select(
        "key", "start", (F.col("start") + length).alias("stop"))


def text_anchors(texts: pa.Array, length: int, by_words: bool) -> tuple[np.ndarray, ...]:
    """`find_anchors` of texts, with positions in their searched bytes.

    Passages start at words, so there the search goes from word to word. That
    takes an eighth of the time and memory of a search from byte to byte.
    """
    if not by_words:
        data, at = text_bytes(texts)
        return find_anchors(np.frombuffer(data, np.uint8), at, length)
    text, gram, content, *places = find_anchors(*hashed_words(texts, CASED_WORDS), length // WORD_BYTES)
    return (text, gram, content, *[place * WORD_BYTES for place in places])


def anchor_rows(texts: DataFrame, length: int, by_words: bool) -> DataFrame:
    """gram, content, key, anchor, first and last of every text's anchors."""

    def find(batches):
        for batch in batches:
            for a, b in slices(batch.column(1)):
                text, *values = text_anchors(batch.column(1)[a:b], length, by_words)
                yield pa.record_batch([batch.column(0)[a:b].take(pa.array(text)), *[pa.array(v) for v in values]],
                                      names=["key", "gram", "content", "anchor", "first", "last"])
        release_memory()

    return texts.select("key", "text").mapInArrow(
        find, "key long, gram long, content long, anchor long, first long, last long")


def contexts_of(texts: DataFrame, length: int, by_words: bool) -> DataFrame:
    """One row for each of a text's `spots`, with the bytes of all its windows."""

    def cut(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(searched_bytes(batch.column(1)[i:i + 1], by_words)[0], np.uint8)
                spots = batch.column(2)[i].values
                gram, anchor, first, last = (spots.field(j) for j in range(4))
                begin = first.to_numpy()
                sizes = last.to_numpy() - begin + length
                step = max(1, SHARD_BYTES // int(sizes.max()))
                for a in range(0, len(sizes), step):
                    part = slice(a, a + step)
                    ends = np.append(0, np.cumsum(sizes[part])).astype(np.int32)
                    context = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                        None, pa.py_buffer(ends), pa.py_buffer(gather(data, begin[part], sizes[part]))])
                    n = len(context)
                    yield pa.record_batch([gram.slice(a, n), pa.array(np.full(n, batch.column(0)[i].as_py())),
                                           anchor.slice(a, n), first.slice(a, n), last.slice(a, n), context],
                                          names=["gram", "key", "anchor", "first", "last", "context"])
        release_memory()

    return texts.select("key", "text", "spots").mapInArrow(
        cut, "gram long, key long, anchor long, first long, last long, context binary")


def without_spans(texts: DataFrame, length: int, by_words: bool) -> DataFrame:
    """key, kept (bytes outside the text's `spans`), n_removed and n_spans (runs of removed bytes)."""

    def cut(batches):
        for batch in batches:
            out = []
            for i, (key, text, spans) in enumerate(zip(*batch.columns, strict=True)):
                data, pieces, end, runs = text.as_buffer().to_pybytes(), [], -1, 0
                found = [(s["start"], s["stop"]) for s in spans.as_py()]
                for span in sorted(word_spans(batch.column(1)[i:i + 1], found, length) if by_words else found):
                    if span[0] > end:
                        pieces.append(data[max(end, 0):span[0]])
                        runs += 1
                    end = max(end, span[1])
                kept = b"".join([*pieces, data[end:]])
                out.append((key.as_py(), kept, len(data) - len(kept), runs))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                names=["key", "kept", "n_removed", "n_spans"])
        release_memory()

    return texts.select("key", "text", "spans").mapInArrow(
        cut, "key long, kept binary, n_removed long, n_spans long")


def text_key(name: str = "text"):
    """Names a text in `texts_without_repeats`; a null text counts as empty."""
    return F.xxhash64(F.coalesce(name, F.lit("")))


def texts_without_repeats(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """What is left of each text that shares a string of `length` bytes with any text, itself included.

    One row per distinct text that loses bytes: key (see `text_key`), kept
    (the remaining bytes of its UTF-8 form), n_removed and n_spans (maximal runs of removed bytes).
    Every occurrence of a repeated string goes, the first as well. A text
    that occurs more than once thus goes as a whole if it has `length` bytes.
    Strings do not cross documents. Texts that keep all their bytes have no row;
    null, empty and short texts are among them. Only `text` is read.
    """
    return without_repeats(docs.where(F.octet_length("text") >= length), length, by_words=False, crowd=crowd)


def texts_without_passages(docs: DataFrame, words: int = 51, crowd: int = CROWD) -> DataFrame:
    """What is left of each text that shares a passage of `words` words with any text, itself included.

    Rows are those of `texts_without_repeats`. Words are equal with their case and
    punctuation; the white space between them may differ. However few bytes the
    words have, they go with the white space behind them, and shorter passages stay.
    """
    long_enough = (F.octet_length("text") >= 2 * words - 1) & (F.regexp_count("text", F.lit(WORD)) >= words)
    return without_repeats(docs.where(long_enough), words * WORD_BYTES, by_words=True, crowd=crowd)


def without_repeats(docs: DataFrame, length: int, by_words: bool, crowd: int) -> DataFrame:
    """The rows of `texts_without_repeats` for texts that have `length` searched bytes."""
    texts = docs.select(text_key().alias("key"), "text")
    copied = texts.groupBy("key").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size")) \
        .where("copies > 1")
    copied = checkpointed(copied.select("key", F.lit(b"").alias("kept"), F.col("size").cast("long").alias("n_removed"),
                                        F.lit(1).cast("long").alias("n_spans")))
    anchors = checkpointed(anchor_rows(texts, length, by_words))
    # Runs with the same content repeat as a whole. One of them stands for all in the search.
    places = ["key", "anchor", "first", "last"]
    contents = checkpointed(anchors.groupBy("gram", "content").agg(
        *[F.first(c).alias(c) for c in places],
        ((F.min("key") != F.max("key")) | (F.min("anchor") != F.max("anchor"))).alias("again")))
    equal = anchors.join(contents.where("again").select("gram", "content"), ["gram", "content"], "left_semi") \
        .select("key", F.col("first").alias("start"), (F.col("last") + length).alias("stop")).distinct()
    shared = contents.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1") \
        .select("gram", (F.col("n") > crowd).alias("crowded"))
    spots = contents.join(shared, "gram").groupBy("key").agg(
        F.collect_list(F.struct("gram", "anchor", "first", "last", "crowded")).alias("spots"))
    spots = checkpointed(spots.join(equal.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("equal")),
                                    "key", "full"))
    wanted = checkpointed(maybe_in(texts, spots, "key").dropDuplicates(["key"]).join(spots, "key"))

    def contexts(chosen):
        some = wanted.withColumn("spots", F.filter("spots", chosen)).where(F.size("spots") > 0)
        return contexts_of(some, length, by_words)

    spans = repeated_spans(contexts(lambda spot: ~spot["crowded"]), length).union(
        repeated_hashes(contexts(lambda spot: spot["crowded"]), length, WORD_BYTES if by_words else 1))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    once = wanted.select("key", "text", "equal").join(copied, "key", "left_anti").join(spans, "key", "left")
    once = once.withColumn("spans", F.concat(F.coalesce("equal", none), F.coalesce("found", none)))
    return without_spans(once.where(F.size("spans") > 0), length, by_words).union(copied)
