"""Token ids of a corpus as grammar-compressed files with random access.

Re-Pair compression: within a shard, pairs of neighbouring symbols that occur
often are replaced by a new symbol, again and again. A shard stores the pairs
(its rules), the number of ids each rule expands to, and the remaining
symbols, so any document can be decoded without expanding what precedes it.

A store is a folder of Parquet files with one row per shard, written and read
by Spark, so it can lie in any file system that Spark reaches:

| column | meaning |
|---|---|
| part, start | number of the sorted range the shard belongs to, and the ids before it in that range |
| doc_ids, doc_lengths | documents in order, and their numbers of ids |
| first_rule | symbols below are token ids, symbol first_rule + i is rule i |
| rules | two little-endian unsigned 32-bit symbols per rule |
| rule_lengths | ids that each rule expands to, little-endian unsigned 32-bit |
| symbols | the compressed ids, little-endian unsigned 32-bit, or 16-bit if `wide` is false |
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import gather, release_memory, slices, texts_of
from ledgerlens.llm.encoding import encoder

SHARD_IDS = 1 << 20
ROUNDS = 6
LEAST_COUNT = 24
CELL_BITS = 20

SHARD_SCHEMA = pa.schema([
    ("part", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("first_rule", pa.int64()), ("rules", pa.binary()),
    ("rule_lengths", pa.binary()), ("wide", pa.bool_()), ("symbols", pa.binary())])
SHARD_DDL = ("part long, start long, doc_ids array<long>, doc_lengths array<long>, first_rule long, "
             "rules binary, rule_lengths binary, wide boolean, symbols binary")


def hash_cells(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELL_BITS)).view(np.int64)


def frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted pairs that occur at least `least` times, where they occur, and which pair is there.

    Hash cells are counted first, so only positions in full cells are sorted and searched.
    """
    cells = hash_cells(pairs)
    places = np.flatnonzero((np.bincount(cells, minlength=1 << CELL_BITS) >= least)[cells])
    some = pairs[places]
    found, counts = np.unique(some, return_counts=True)
    found = found[counts >= least]
    if not len(found):
        return found, places[:0], places[:0]
    # Of frequent pairs that share a cell, one is placed now and the others in a later round.
    in_cell = np.zeros(1 << CELL_BITS, np.int64)
    in_cell[hash_cells(found)] = np.arange(len(found))
    which = in_cell[cells[places]]
    hit = found[which] == some
    return found, places[hit], which[hit]


def compress(ids: np.ndarray, rounds: int = ROUNDS, least: int = LEAST_COUNT):
    """(symbols, rules, expansion lengths, first rule's symbol) of a shard's ids."""
    symbols = ids.astype(np.uint64)
    first_rule = int(symbols.max()) + 1 if len(symbols) else 0
    rules = np.empty((0, 2), np.uint64)
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        found, hits, which = frequent_pairs(pairs, least)
        if not len(found):
            break
        # Of hits that overlap in a chain, every second one is replaced.
        fresh = np.diff(hits, prepend=-2) > 1
        chain = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
        taken = (np.arange(len(hits)) - chain) % 2 == 0
        hits = hits[taken]
        used, rule = np.unique(which[taken], return_inverse=True)
        symbols[hits] = np.uint64(first_rule + len(rules)) + rule.astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols = symbols[keep]
        new = found[used]
        rules = np.vstack([rules, np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], 1)])
    lengths = np.ones(len(rules), np.int64)
    for i, (left, right) in enumerate(rules.astype(np.int64).tolist()):
        lengths[i] = sum(1 if s < first_rule else lengths[s - first_rule] for s in (left, right))
    return symbols, rules, lengths, first_rule


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that `symbols` stand for."""
    ends = np.cumsum(lengths)
    table = np.empty(int(lengths.sum()), np.uint32)
    starts = ends - lengths
    for i, pair in enumerate(rules.tolist()):
        at = starts[i]
        for symbol in pair:
            if symbol < first_rule:
                table[at] = symbol
                at += 1
            else:
                rule = symbol - first_rule
                table[at:at + lengths[rule]] = table[starts[rule]:ends[rule]]
                at += lengths[rule]
    ruled = symbols >= first_rule
    # Plain ids follow the rules' expansions in the table that is gathered from.
    flat = np.concatenate([table, symbols[~ruled].astype(np.uint32)])
    size, begin = np.ones(len(symbols), np.int64), np.empty(len(symbols), np.int64)
    rule = symbols[ruled].astype(np.int64) - first_rule
    size[ruled], begin[ruled] = lengths[rule], starts[rule]
    begin[~ruled] = len(table) + np.arange(len(symbols) - len(rule))
    return gather(flat, begin, size)


def shard_row(part: int, start: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    symbols, rules, lengths, first_rule = compress(np.concatenate(texts))
    wide = first_rule + len(rules) > 1 << 16
    row = [part, start, doc_ids, [len(t) for t in texts], first_rule, rules.astype("<u4").tobytes(),
           lengths.astype("<u4").tobytes(), wide, symbols.astype("<u4" if wide else "<u2").tobytes()]
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, SHARD_SCHEMA, strict=True)],
                           schema=SHARD_SCHEMA)


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every text, append `end_id`, and write the ids in doc_id order.

    A null text counts as empty. Rows without a doc_id come first; rows that
    share one follow each other in the order of their texts.
    """
    end = np.array([end_id], np.uint32)

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, waiting, size = [], [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for first, last in slices(texts, 4_000_000):
                encoded = encoder(tokenizer_path).encode(texts[first:last])
                for doc_id, tokens in zip(ids[first:last], encoded, strict=True):
                    doc_ids.append(doc_id)
                    waiting.append(np.concatenate([tokens, end]))
                    size += len(waiting[-1])
                    if size >= SHARD_IDS:
                        yield shard_row(part, start, doc_ids, waiting)
                        start, doc_ids, waiting, size = start + size, [], [], 0
                        release_memory()
        if waiting:
            yield shard_row(part, start, doc_ids, waiting)
        release_memory()

    (texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SHARD_DDL).write.parquet(folder))


def decode_shard(row: dict) -> list[np.ndarray]:
    """Ids of each document of a shard."""
    symbols = np.frombuffer(row["symbols"], "<u4" if row["wide"] else "<u2")
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)
    ids = expand(symbols, rules, lengths, row["first_rule"])
    return np.split(ids, np.cumsum(row["doc_lengths"])[:-1])


def decode_document(row: dict, position: int) -> np.ndarray:
    """Ids of the document at `position` of a shard, from the symbols that cover it."""
    symbols = np.frombuffer(row["symbols"], "<u4" if row["wide"] else "<u2")
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)
    first_rule = row["first_rule"]
    size = np.ones(len(symbols), np.int64)
    ruled = symbols >= first_rule
    size[ruled] = lengths[symbols[ruled].astype(np.int64) - first_rule]
    ends = np.cumsum(size)
    start = sum(row["doc_lengths"][:position])
    stop = start + row["doc_lengths"][position]
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    ids = expand(symbols[first:last], rules, lengths, first_rule)
    skip = start - (ends[first] - size[first])
    return ids[skip:skip + stop - start]


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and ids."""
    shards = spark.read.parquet(folder)
    fields = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("doc_id", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def decode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                texts = decode_shard(row)
                lengths = np.array(row["doc_lengths"], np.int64)
                yield pa.record_batch([
                    pa.array(np.full(len(texts), row["part"])),
                    pa.array(row["start"] + np.cumsum(lengths) - lengths),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(lengths),
                    pa.array([t.astype("<u4").tobytes() for t in texts], pa.binary())], schema=fields)

    documents = shards.mapInArrow(
        decode, "part long, start long, doc_id long, n_tokens long, ids binary")
    # One row for each sorted range: as many as the writing job had tasks.
    sizes = shards.groupBy("part").agg(
        F.sum(F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (documents.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))
