"""Phrase mining against counts of every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm.phrases import top_phrases

SCHEMA = "lang string, text string, rank string, n long, word string"


def expected(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text, *_ in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(5):
                for at in range(len(words) - size + 1 if size else len(words)):
                    counts["und" if lang is None else lang][tuple(words[at:at + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        longest = Counter()
        for p, n in candidates.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    longest[p[at:at + size]] = max(longest[p[at:at + size]], n)
        scored = []
        for p, a in candidates.items():
            if 100 * longest[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, f[()], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "times", "é", "Éa", "don't", "a-b", "\x00x", "日本"]
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "; "]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "fr", None, ""]), text + " new york times of the" * (i % 3), None, 1, "w"))
    return [*rows, rows[0], rows[0], ("en", None, None, 1, "w"), ("en", "", None, 1, "w"), ("de", "only one", None, 1, "w"),
            ("fr", "ha " * 5000, None, 1, "w")]


@pytest.mark.parametrize("least,top,sample", [(5, 2000, 0.5), (9, 7, 0.0), (3, 40, 1.0)])
def test_phrases_match_all_counts(spark, least, top, sample):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(4)
    found = top_phrases(docs, least=least, top=top, sample=sample)
    assert sorted(map(tuple, found.collect()), key=str) == expected(made_up_rows(), least, top)


def test_without_frequent_phrases(spark):
    for rows in ([], made_up_rows()[:2]):
        assert top_phrases(spark.createDataFrame(rows, SCHEMA)).count() == 0
