"""Packing documents into training sequences of a fixed capacity.

Harmonic packing: a piece belongs to class k when k pieces of its length fit in
one sequence. Each class has one open sequence, which is full after k pieces,
so a task packs its documents without looking at any other task and without a
shuffle. Documents are cut to the lengths capacity / k, which fill the
sequences of their class exactly; only short rests are packed as they are.
When its input ends, a task joins the pieces of its open sequences and cuts
them at the capacity; what remains becomes sequences of power-of-two lengths,
which need no padding.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.common import release_memory, slices, texts_of
from ledgerlens.llm.encoding import encoder

# Rests of up to capacity / SMALL_PARTS ids are not cut again.
SMALL_PARTS = 32


class HarmonicPacker:
    """Packs (document, ids) pairs and collects one row for each piece."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while start < total:
            rest = total - start
            parts = max(1, -(-self.capacity // rest))
            length = self.capacity // parts
            if parts > SMALL_PARTS:
                parts, length = self.capacity // rest, rest
            waiting = self.open[parts]
            waiting.append((doc_id, start, ids[start:start + length], total))
            start += length
            if len(waiting) == parts:
                self.close(self.open.pop(parts))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total,
                              self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Pack the pieces of all open sequences without padding."""
        pieces = [piece for parts in sorted(self.open) for piece in self.open[parts]][::-1]
        self.open.clear()
        left = sum(len(piece[2]) for piece in pieces)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            chosen = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                chosen.append((doc_id, start, ids, total))
                room -= len(ids)
            self.close(chosen)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                               schema=schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2,
                   capacity: int = 4096) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most `capacity` ids.

    One row per piece: doc_id, start (ids of its document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in
    the sequence. Each document ends with `end_id`, so a null or empty text
    gives one id. Rows that repeat a doc_id, or have none, are packed as
    documents of their own. Other columns are not read.
    """
    out = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    arrow = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in out])
    end = np.array([end_id], np.uint32)

    def pack(batches):
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for first, last in slices(texts, 6_000_000):
                encoded = encoder(tokenizer_path).encode(texts[first:last])
                for doc_id, ids in zip(doc_ids[first:last], encoded, strict=True):
                    packer.add(doc_id, np.concatenate([ids, end]))
                yield packer.take(arrow)
        packer.finish()
        yield packer.take(arrow)
        release_memory()

    return texts_of(docs).mapInArrow(pack, out)
