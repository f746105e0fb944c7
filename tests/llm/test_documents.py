"""Training-data operators against brute-force versions and round trips on small rows."""

import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_repeated_passages
from ledgerlens.llm import encoding
from ledgerlens.llm.class_model import fit_class_model, score_texts
from ledgerlens.llm.encoding import encoder, listed, tokenizer_file
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.nearest import top_inner_products
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeats import text_anchors, text_key, texts_without_passages, texts_without_repeats
from ledgerlens.llm.similar import cross_pairs, dealt_by_size, similar_groups
from ledgerlens.llm.token_store import read_token_store, write_token_store
from ledgerlens.llm.words import word_hash
from ledgerlens.session import new_output_dir

SCHEMA = "doc_id long, text string, source string, size string, row string"


def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: copies, near copies, shared passages, repeats, odd rows."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(150)]
    passage = " ".join(rng.choice(words) for _ in range(110))
    texts = [" ".join(base)] * 3
    for edits in (1, 2, 3, 5, 8, 12, 30):
        near = list(base)
        for at in rng.sample(range(150), edits):
            near[at] = rng.choice(words)
        texts.append(" ".join(near))
    for _ in range(4):
        texts.append(" ".join(rng.choice(words) for _ in range(60)) + " " + passage + " end")
    return [*texts, None, "", " \n", "two words", "Two  words", "x" * 900, "ab " * 400, "long " + "word " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "abc"[i % 3] if i % 5 else None, "s", "r") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_groups_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.size, r.component) for r in similar_groups(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}


def test_rows_meet_once_in_groups_of_bounded_size(spark):
    rng = random.Random(8)
    sets = {}
    for i in range(240):
        near = set(sets[i - 1]) if i % 3 else set(rng.sample(range(10_000), rng.choice([1, 4, 20, 24, 30, 38, 90])))
        sets[i] = sorted(near - set(rng.sample(sorted(near), len(near) // 9)) | {10_000 + i})
    part = {i: i // 2 for i in sets}
    rows = spark.createDataFrame([(i, part[i], len(s), s[-1], s) for i, s in sets.items()],
                                 "row long, part long, size long, last long, shingles array<long>")
    dealt, groups = dealt_by_size(rows, 0.8, 300)
    held = {r.group: r.n for r in dealt.where("not asks").groupBy("group").agg(F.sum(F.size("shingles")).alias("n")).collect()}
    assert groups >= 12 and max(held.values()) < 900 and sum(held.values()) == sum(map(len, sets.values()))
    found = [tuple(sorted(r)) for r in cross_pairs(rows, 0.8, 300).collect()]
    similar = {(a, b) for a in sets for b in sets if a < b and part[a] != part[b]
               and 10 * len(set(sets[a]) & set(sets[b])) >= 8 * len(set(sets[a]) | set(sets[b]))}
    assert len(found) == len(set(found)) and set(found) >= similar and len(similar) > 20
    assert cross_pairs(rows.limit(0), 0.8).count() == 0


def test_repeats_match_counted_windows(docs):
    data = [(text or "").encode() for text in made_up_texts()]
    counts = Counter(d[p:p + 400] for d in data for p in range(len(d) - 399))
    found = {r.key: r for r in texts_without_repeats(docs).collect()}
    keys = {r.doc_id: r.key for r in docs.select("doc_id", text_key().alias("key")).collect()}
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 399):
            if counts[text[p:p + 400]] > 1:
                gone[p:p + 400] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        row = found.get(keys[i])
        assert (bytes(row.kept) if row else text) == kept
        assert (row.n_spans if row else 0) == int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_passages_match_counted_word_windows(docs):
    words = [(text or "").split() for text in made_up_texts()]
    counts = Counter(tuple(w[p:p + 51]) for w in words for p in range(len(w) - 50))
    found = {r.key: bytes(r.kept).decode().split() for r in texts_without_passages(docs).collect()}
    keys = {r.doc_id: r.key for r in docs.select("doc_id", text_key().alias("key")).collect()}
    for i, own in enumerate(words):
        gone = {q for p in range(len(own) - 50) if counts[tuple(own[p:p + 51])] > 1 for q in range(p, p + 51)}
        assert found.get(keys[i], own) == [w for q, w in enumerate(own) if q not in gone]


def test_passages_need_less_memory_than_byte_strings():
    texts, peaks = pa.array([f"{i} ".join("many words in a row ".split(" ")) * 500 for i in range(200)]), []
    for by_words in (False, True):
        text_anchors(texts, 408, by_words)
        tracemalloc.start()
        text_anchors(texts, 408, by_words)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < peaks[0] / 2


@pytest.mark.parametrize("search", [texts_without_repeats, texts_without_passages])
def test_crowded_strings_are_found_by_hash(docs, search):
    few, crowded = (sorted(tuple(r) for r in search(docs, crowd=n).collect()) for n in (1000, 1))
    assert few == crowded and len(few) > 5


def test_shared_passage_goes_from_51_words_on(spark):
    # Made up for the test: short words, so that 51 of them have far fewer than 400 bytes.
    texts = []
    for name, n in (("a", 51), ("b", 50)):
        passage = " ".join(f"{name}{i}" for i in range(n))
        texts += [f"{name} one starts {passage} and ends", f"{name} two opens\n{passage}\nthen closes"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = [r.text for r in without_repeated_passages(spark, docs, "").orderBy("doc_id").collect()]
    assert left == ["a one starts and ends", "a two opens\nthen closes", *texts[2:]]


def test_many_words_are_listed_fast():
    words = pa.array(["", *[f"wé{i}" for i in range(200_000)], "a\nb"])
    took = []
    for method in (listed, pa.Array.to_pylist):
        start = time.thread_time()
        assert len(method(words)) == len(words)
        took.append(time.thread_time() - start)
    assert listed(words) == words.to_pylist() and took[0] < took[1] / 2
    assert listed(words[:0]) == [] and listed(words[:1]) == [""]


def test_forgotten_words_keep_the_ids_of_their_pieces(monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 100)
    words, learned = encoding.TokenEncoder(tokenizer_file()), []
    learn = words.words.learn_pieces
    monkeypatch.setattr(words.words, "learn_pieces", lambda new: (learned.extend(new), learn(new)))
    texts = pa.array([" ".join(f"{w}{mark}" for w in ("one", "two", "three") for mark in "!?.,;:" * n) for n in range(1, 9)]
                     + [" ".join(f"(one{i})" for i in range(90)), "one two"])
    for _ in range(3):
        for i in range(len(texts)):
            found = words.encode(texts[i:i + 1])[0].tolist()
            assert found == words.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
    assert len(learned) == len(set(learned))


def test_packed_pieces_rebuild_every_document(docs):
    pieces = pack_documents(docs, tokenizer_file()).toPandas()
    tokenizer = encoder(tokenizer_file()).tokenizer
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(made_up_texts()[doc_id] or "", add_special_tokens=False).ids, 2]
    assert pieces.doc_id.nunique() == docs.count()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 4096


def test_token_store_returns_what_it_was_given(spark, docs):
    folder = new_output_dir(spark, "token_store")
    write_token_store(docs, folder, tokenizer_file())
    tokenizer, start = encoder(tokenizer_file()).tokenizer, 0
    for row in read_token_store(spark, folder).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(made_up_texts()[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_every_counted_word_has_a_class_by_its_neighbours(spark):
    # Made-up sentences: nouns follow "the" or "a", verbs follow "we" or "they".
    rng = random.Random(1)
    texts = [" ".join(f"{rng.choice(['we', 'they'])} verb{rng.randrange(30)} {rng.choice(['the', 'a'])} "
                      f"noun{rng.randrange(30)}" for _ in range(40)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    models = [fit_class_model(docs, clustered=34, classes=12, frequent=n) for n in (20, 1000)]
    of = {r.word: r["class"] for r in models[0].vocabulary.collect()}
    verbs, nouns = ({of[int(np.uint64(word_hash(f"{kind}{i}")).view(np.int64))] for i in range(30)}
                    for kind in ("verb", "noun"))
    assert len(of) == 65 and not verbs & nouns
    odd = spark.createDataFrame([(0, texts[0]), (1, "we unheard the noun1 of unheard words"), (2, None)], docs.schema)
    few, all_ = ([tuple(r) for r in score_texts(odd, m).orderBy("doc_id").collect()] for m in models)
    assert np.allclose(few, all_) and [r[2] for r in few] == [161, 4, 1]


def test_mix_counts_every_row_and_agrees_on_reruns(docs):
    first, again = (sorted(mix_sources(docs).select("doc_id", "size", "copies").collect()) for _ in range(2))
    assert first == again and len(first) == docs.count()
    assert all(0 <= r.copies <= 3 for r in first)


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(1024 * vectors).astype(int)
    for query in (0, 100, 200):
        scores = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_empty_table(docs):
    none = docs.where(F.lit(False))
    for result in (similar_groups(none), texts_without_repeats(none), mix_sources(none),
                   pack_documents(none, tokenizer_file())):
        assert result.count() == 0
