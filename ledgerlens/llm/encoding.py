"""Exact tokenizer ids at corpus speed.

Natural text repeats its words, so a tokenizer that drops white space and
never joins words needs to encode each word once. `TokenEncoder` remembers the
ids of words and of their pieces, and gives new pieces to the tokenizer's own
model, many at once. Any other tokenizer file encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from ledgerlens.llm.common import gather

# The pre-tokenizer pattern of tokenizers whose words can be encoded one by one.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same pattern for lower-case words of Latin letters, digits and signs.
LETTER, DIGIT = "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"
LATIN_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^ {LETTER}{DIGIT}]+| ")
LATIN_WORD = re.compile("[!-~¡-įı-ſ]+")
CACHED_WORDS, CACHED_PIECES = 300_000, 400_000


def listed(words: pa.Array) -> list[str]:
    """Words without spaces as a list, cut from one string. Arrow would make an object of its own for each."""
    row = pa.ListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(row, " ")[0].as_py().split(" ") if len(words) else []


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class IdTable:
    """Ids of strings, looked up by position for many strings at once."""

    def __init__(self):
        self.position: dict[str, int] = {}
        self.flat, self.starts, self.lengths = array("I"), array("q"), array("q")

    def add(self, keys: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self.starts)
        self.position.update(zip(keys, range(first, first + len(keys)), strict=True))
        self.starts.frombytes((len(self.flat) + np.cumsum(lengths) - lengths).astype(np.int64).tobytes())
        self.lengths.frombytes(lengths.astype(np.int64).tobytes())
        self.flat.frombytes(ids.astype(np.uint32).tobytes())

    def places(self, keys: list[str], learn: Callable[[list[str]], None]) -> np.ndarray:
        """Position of each key. `learn` gets those that are new, each once, and has to add them."""
        at = np.fromiter(map(self.position.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(at < 0)
        if len(new):
            unseen = [keys[i] for i in new.tolist()]
            learn(list(dict.fromkeys(unseen)))
            at[new] = np.fromiter(map(self.position.__getitem__, unseen), np.int64, len(unseen))
        return at

    def ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the keys at these positions, in a row, and how many each has."""
        lengths = np.frombuffer(self.lengths, np.int64)[at]
        starts = np.frombuffer(self.starts, np.int64)[at]
        return gather(np.frombuffer(self.flat, np.uint32), starts, lengths), lengths


class WordTable(IdTable):
    """Ids of words, put together from the ids of their pieces."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.characters = tokenizer, byte_characters()
        self.by_piece = Tokenizer(tokenizer.model)
        self.by_piece.pre_tokenizer = CharDelimiterSplit(" ")
        self.forget_pieces()
        vocabulary = tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def forget_pieces(self) -> None:
        """Start with the space alone, which has no ids and position 0."""
        self.pieces = IdTable()
        self.pieces.add([" "], np.empty(0), np.zeros(1))

    def forget_if_full(self) -> None:
        """Bound the memory. Most pieces of forgotten words come again, so pieces have a limit of their own."""
        if len(self.position) > CACHED_WORDS:
            super().__init__()
        if len(self.pieces.position) > CACHED_PIECES:
            self.forget_pieces()

    def learn(self, new: list[str]) -> None:
        latin = [w for w in new if LATIN_WORD.fullmatch(w) and "<|" not in w]
        known = set(latin)
        other = [w for w in new if w not in known]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.add(other, np.array([i for ids in encoded for i in ids]),
                 np.array([len(ids) for ids in encoded]))
        if latin:
            pieces = LATIN_PIECE.findall(" ".join(latin).lower())
            at = self.pieces.places(pieces, self.learn_pieces)
            ids, lengths = self.pieces.ids(at)
            ends = np.append(np.cumsum(lengths)[at == 0], len(ids))
            self.add(latin, ids, np.diff(ends, prepend=0))

    def learn_pieces(self, pieces: list[str]) -> None:
        text = " ".join(pieces).encode().decode("latin-1").translate(self.characters | {32: " "})
        ids = np.array(self.by_piece.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        self.pieces.add(pieces, ids, np.diff(np.flatnonzero(self.ends_piece[ids]), prepend=-1))


class TokenEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        cases = (spec["normalizer"] or {}).get("normalizers", [])
        self.by_word = (
            [s.get("pattern", {}).get("Regex") for s in steps[:1]] == [WORD_PATTERN]
            and steps[0]["behavior"] == "Removed"
            and [c["type"] for c in cases] == ["NFC", "Replace", "Lowercase"])
        self.words = WordTable(self.tokenizer)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as the tokenizer gives them without special tokens."""
        if not self.by_word:
            encoded = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return [np.array(e.ids, np.uint32) for e in encoded]
        self.words.forget_if_full()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        at = self.words.places(listed(words.dictionary), self.words.learn)
        ids, lengths = self.words.ids(at[words.indices.to_numpy()])
        word_ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return np.split(ids, np.cumsum(lengths)[word_ends - 1][:-1])


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder for each worker process and tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
