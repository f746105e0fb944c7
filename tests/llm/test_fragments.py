"""Encoding by forced boundaries against the tokenizers library, on texts made up for the tests."""

import random

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import tokenizer_file
from ledgerlens.llm.fragments import coder, decoded_ids, encoded_texts

TEXTS = [
    None, "", "  ", "a<|endoftext|>b <|startoftext|>", "<|endoftext", "É́ë İstanbul ΣΑΣ ǅ", "  x y　z ",
    "日本語テキスト 123 ١٢", "don't we'll 'S", "\x00\x01 a\x00b \x1c\x1f", "🙂🙂👩‍👩‍👧", "x" * 5000, "ﬁ ſ K Å ̀a", "a\tb\r\nc\x0bd\x0ce\x85f",
    "zq" * 300 + " qz", "word " * 20_000, "\n\n\n  x",
]


def all_texts():
    rng = random.Random(1)
    signs = "ab é'sl<|>\n\t 19ßẞĳ̧́Ωम्한‍.,-_"
    return TEXTS + ["".join(rng.choice(signs) for _ in range(60)) for _ in range(400)] + ["same text"] * 3


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(spark, name):
    path = tokenizer_file(name)
    rows = [(i if i else None, text, "x", [1]) for i, text in enumerate(all_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids array<int>").repartition(3)
    found = {r.doc_id or 0: r for r in decoded_ids(encoded_texts(docs, path), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert len(found) == len(rows)
    for i, text in enumerate(all_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False)), text


def test_words_are_cut_where_no_token_holds_both_bytes():
    pieces, _ = coder(tokenizer_file()).pieces(["qzzqx", "the"])
    fragments, owners = coder(tokenizer_file()).cut(pieces)
    assert "".join(fragments).replace(" ", "") == "qzzqxthe" and fragments[-1] == "the "
    assert len(fragments) > 2 and owners.tolist() == [0] * (len(fragments) - 1) + [1]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decoded_ids(encoded_texts(none, tokenizer_file()), tokenizer_file()).count() == 0
