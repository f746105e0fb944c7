"""Byte-pair encoding and decoding by forced boundaries.

Two neighbouring bytes that stand side by side inside no vocabulary token can
never be merged. Between them the text is cut for certain, whatever the merges are. The
fragments between cuts are encoded on their own and their ids joined, so each
different fragment is encoded once however often the corpus repeats it.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ledgerlens.llm.common import release_memory, slices, texts_of
from ledgerlens.llm.encoding import IdTable, byte_characters

# Fragments and words that a worker remembers before it starts anew.
REMEMBERED = 400_000


def inner_pairs(tokens: list[bytes]) -> np.ndarray:
    """A table of 256 x 256 flags: which pairs of bytes stand side by side inside a token."""
    flat = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
    inside = np.ones(len(flat), bool)
    inside[np.cumsum([len(t) for t in tokens]) - 1] = False
    table = np.zeros(1 << 16, bool)
    table[(flat[:-1] << 8 | flat[1:])[inside[:-1]]] = True
    return table


class FragmentCoder:
    """Encodes and decodes as the tokenizer file says, without special tokens of its own, truncation or padding.

    The file must hold a byte-level BPE model, and no decoder or the byte-level one.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, decoder = spec["model"], spec["decoder"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{path} holds no byte-level BPE model")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"{path} has a decoder of type {decoder['type']}")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.joined_by_space = decoder is None
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Only the last fragment of a piece carries the word-end mark.
        self.inner = Tokenizer(BPE(model["vocab"], merges))
        self.last = (Tokenizer(BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)) if self.suffix
                     else self.inner)
        characters = byte_characters()
        self.to_byte = {c: b for b, c in characters.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = [t.removesuffix(self.suffix).translate(self.to_byte).encode("latin-1")
                 for t in model["vocab"] if t not in self.added]
        self.mergeable = inner_pairs([t for t in plain if t])
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        # White space that the tokenizer drops is a cut too, and there the text falls into words.
        self.has_words = self.pieces([" x  x\t"])[0] == ["x", "x"]
        names = tokenizer.get_vocab(with_added_tokens=True)
        self.names = np.full(max(names.values()) + 1, "", object)
        self.names[list(names.values())] = list(names)
        self.forget()

    def forget(self) -> None:
        self.words, self.fragments = IdTable(), IdTable()

    def pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """What the tokenizer splits words into, with a character for each byte, and each piece's word."""
        found, owners = [], []
        alone = [i for i, w in enumerate(words) if not self.has_words or w.split() != [w]] if words[1:] else [0]
        together = np.delete(np.arange(len(words)), alone)
        for own in [together, *([i] for i in alone)]:
            text = " ".join(words[i] for i in own)
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            split = self.splitter.pre_tokenize_str(text) if text else []
            found += [piece for piece, _ in split]
            if len(own) == 1:
                owners.append(np.full(len(split), own[0]))
            elif split:
                spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
                owners.append(own[np.searchsorted(spaces, [start for _, (start, _) in split])])
        return found, np.concatenate([np.empty(0, np.int64), *owners])

    def cut(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """Fragments of the pieces between certain cuts, and the piece of each.

        The last fragment of a piece ends with a space, which stands for no byte.
        """
        text = "".join(pieces)
        raw = np.frombuffer(text.translate(self.to_byte).encode("latin-1"), np.uint8).astype(np.int64)
        ends = np.cumsum([len(p) for p in pieces])
        certain = np.append(~self.mergeable[raw[:-1] << 8 | raw[1:]], True)
        certain[ends - 1] = True
        cuts = np.flatnonzero(certain) + 1
        owner = np.searchsorted(ends, cuts)
        marks = np.where(ends[owner] == cuts, " ", "").tolist()
        bounds = [0, *cuts.tolist()]
        return [text[a:b] + m for a, b, m in zip(bounds, bounds[1:], marks, strict=False)], owner

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without special tokens, in a row, and how many each has."""
        pieces, owners = self.pieces(words) if words else ([], [])
        if not pieces:
            return np.empty(0, np.uint32), np.zeros(len(words), np.int64)
        order = np.argsort(owners, kind="stable")
        fragments, piece = self.cut([pieces[i] for i in order])
        ids, lengths = self.fragments.ids(self.fragments.places(fragments, self.learn_fragments))
        return ids, np.bincount(owners[order][piece], lengths, len(words)).astype(np.int64)

    def learn_fragments(self, new: list[str]) -> None:
        for model, is_last in ((self.inner, False), (self.last, True)):
            some = [f for f in new if f.endswith(" ") is is_last]
            ids = [e.ids for e in model.encode_batch_fast([f.rstrip(" ") for f in some], add_special_tokens=False)]
            self.fragments.add(some, np.array([i for own in ids for i in own]), np.array([len(own) for own in ids]))

    def learn(self, new: list[str]) -> None:
        """Remember the ids of new words. Special tokens inside them count as such."""
        special = [w for w in new if self.added and self.special.search(w)]
        self.words.add(plain := list(set(new).difference(special)), *self.ids_of(plain))
        for word in special:
            own = [np.array([self.added[part]]) if n % 2 else self.ids_of([part])[0]
                   for n, part in enumerate(self.special.split(word))]
            self.words.add([word], np.concatenate(own), np.array([sum(map(len, own))]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if len(self.words.position) > REMEMBERED:
            self.forget()
        split = (pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ") if self.has_words
                 else pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), texts))
        words = split.flatten().dictionary_encode()
        at = self.words.places(words.dictionary.to_pylist(), self.learn)
        ids, lengths = self.words.ids(at[words.indices.to_numpy()])
        before = np.append(0, np.cumsum(lengths))
        first = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(before[first].astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included."""
        names = self.names[ids]
        if self.joined_by_space:
            return " ".join(names)
        return b"".join(n.encode() if n in self.added else n.translate(self.to_byte).encode("latin-1")
                        for n in names).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(path: str) -> FragmentCoder:
    """One coder for each worker process and tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return FragmentCoder(path)


def encoded_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and the token ids of every text.

    A null or empty text has no ids. Repeated rows, and rows without a doc_id, are encoded each.
    Other columns are not read.
    """

    def encode(batches):
        for batch in batches:
            for first, last in slices(batch.column(1), 2_000_000):
                ids = coder(tokenizer_path).encode(batch.column(1)[first:last])
                yield pa.record_batch([batch.column(0)[first:last], ids], names=["doc_id", "ids"])
        release_memory()

    return texts_of(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and the text that the ids decode to. Null ids decode to an empty text."""

    def decode(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch[first:first + 200]
                texts = [coder(tokenizer_path).decode(ids.values.to_numpy() if ids.is_valid else []) for ids in some.column(1)]
                yield pa.record_batch([*some.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])
        release_memory()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
