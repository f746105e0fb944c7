"""License notices and similar fingerprints against brute-force versions."""

import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm.licenses import TEMPLATES, scan_licenses
from ledgerlens.llm.spots import ANCHORS, fingerprints, similar_pairs

SCHEMA = "doc_id long, text string, size string, class string"


def plain(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())


def test_license_blocks_match_all_windows(spark):
    # Made-up texts around real notices, some with words left out.
    rng, texts = random.Random(7), [None, "", "the license of the software"]
    for _ in range(60):
        words = [w for w in plain(rng.choice(TEMPLATES)[1]) if rng.random() > 0.17]
        at = rng.randrange(len(words))
        texts.append(" ".join(["Some", "text", *words[:at], *["more"] * rng.randrange(6), *words[at:], "the", "end"]))
    docs = spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: {b.label for b in r.blocks} for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words, expected = plain(text or ""), set()
        for label, template in TEMPLATES:
            sought = set(plain(template))
            window = -(-len(plain(template)) * 5 // 4)
            if any(5 * len(sought & set(words[p:p + window])) >= 4 * len(sought) for p in range(len(words))):
                expected.add(label)
        assert found[i] == expected
    assert 10 < sum(map(bool, found.values())) < 60


def test_notices_in_a_row_each_give_a_block(spark):
    notice = TEMPLATES[0][1]
    length = len(plain(notice))
    docs = spark.createDataFrame([(1, f"{notice}. {notice}. {notice}", "s", "c")], SCHEMA)
    blocks = sorted(scan_licenses(docs).first().blocks, key=lambda b: b.start)
    assert len(blocks) == 3 and all(b.share == 1 for b in blocks)
    assert [b.start // length for b in blocks] == [0, 1, 2]


def test_similar_pairs_match_all_pairs(spark):
    # Made-up texts: edited copies of a few originals of many lengths, exact copies and odd rows.
    rng, texts = random.Random(5), [None, "", "the", "no anchors here", "no anchors here"]
    for length in (12, 40, 150, 600):
        base = [rng.choice(ANCHORS) if rng.random() < 0.4 else f"w{rng.randrange(90)}" for _ in range(length)]
        for edits in (0, 0, 1, 2, 4, 8, 16, 40):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(length)] = f"w{rng.randrange(90)}"
            texts.append(" ".join(text[:length - edits]))
    docs = spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], SCHEMA)
    sets = {r.doc_id: frozenset(r.signatures) for r in fingerprints(docs).collect()}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    members, pairs = similar_pairs(docs)
    assert {r.doc_id: r.representative for r in members.collect()} == {i: first[s] for i, s in sets.items()}
    expected = {(a, b): len(s & t) / len(s | t) for s, a in first.items() for t, b in first.items()
                if a < b and 10 * len(s & t) >= 8 * len(s | t)}
    assert {(r.a, r.b): r.likeness for r in pairs.collect()} == expected and len(expected) > 8
    members, pairs = similar_pairs(docs.where(F.lit(False)))
    assert members.count() == pairs.count() == 0
