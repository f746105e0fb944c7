"""Phrases that occur often and whose words belong together.

Toivonen's method: a sample of the documents proposes frequent phrases. One pass
over all documents then counts the proposed phrases and their negative border,
that is, every phrase whose shorter parts are all proposed. Counts are exact. Where a
phrase of the border proves frequent, longer phrases around it may be frequent
too, so passes over the new border follow until none adds a phrase.

Proposed phrases reach the tasks as a bitmap of fixed size. Phrases that share a
bit are counted in vain; none is lost.
"""

from __future__ import annotations

import zlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed, release_memory, slices
from ledgerlens.llm.words import BASE, byte_table, hash_words, mixed, text_bytes, word_bounds, word_hash

# Words end at a space or tab; a phrase never crosses one of these signs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PHRASE_WORDS = byte_table(b" \t" + BREAKS)
IS_BREAK = bytes(b in BREAKS for b in range(256))

SLOTS = 1 << 27
# Bits in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 1 << 15
COUNTS = "lang string, words array<long>, n long"


@lru_cache(maxsize=1000)
def lang_hash(lang: str) -> np.uint64:
    """Where the hashes of a language's phrases start."""
    return np.uint64(word_hash(lang) if lang.strip() else 0)


def longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return mixed(hashes * np.uint64(BASE) + words)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes % np.uint64(SLOTS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def packed(bitmap: np.ndarray | None) -> bytes | None:
    """A bitmap for the tasks; few of its bits are set unless the corpus is very large."""
    return None if bitmap is None else zlib.compress(bitmap, 1)


def unpacked(data: bytes | None) -> np.ndarray | None:
    return None if data is None else np.frombuffer(zlib.decompress(data), np.uint8)


def counted(lang: str, words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counts of phrases, one row of `words` each."""
    ends = np.arange(len(n) + 1, dtype=np.int32) * words.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(ends), np.ascontiguousarray(words).view(np.int64).ravel())
    return pa.record_batch([pa.array([lang] * len(n), pa.string()), lists, pa.array(n, pa.int64())],
                           names=["lang", "words", "n"])


def by_lang(batch: pa.RecordBatch):
    """(lang, texts) of a batch, in slices of bounded size."""
    for lang in pc.unique(batch.column(0)).to_pylist():
        texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
        for first, last in slices(texts, 1_500_000):
            yield lang, texts[first:last]


def count_slice(lang: str, texts: pa.Array, longest: int, proposed: np.ndarray, before: np.ndarray | None):
    """Counts of the words and of the phrases whose parts are proposed, less those counted `before`.

    The phrase without words counts all words.
    """
    data, at = text_bytes(texts)
    plain = data.translate(PHRASE_WORDS)
    words, _ = hash_words(plain, at)
    if not len(words):
        return
    starts, _ = word_bounds(plain, at)
    breaks = np.cumsum(np.frombuffer(data.translate(IS_BREAK), np.uint8), dtype=np.int64)
    piece = breaks[starts] + np.searchsorted(at, starts, "right")
    if before is None:
        yield counted(lang, np.empty((1, 0), np.uint64), np.array([len(words)]))
    hashes = longer(np.full(len(words), lang_hash(lang)), words)
    wanted = np.full(len(words), before is None)
    for size in range(1, longest + 1):
        _, first, n = np.unique(hashes[wanted], return_index=True, return_counts=True)
        if len(n):
            places = np.flatnonzero(wanted)[first]
            yield counted(lang, words[places[:, None] + np.arange(size)], n)
        if size == longest or len(hashes) < 2:
            return
        inside = holds(proposed, hashes)
        wanted = inside[:-1] & inside[1:] & (piece[size:] == piece[:len(piece) - size])
        if before is not None:
            done = holds(before, hashes)
            wanted &= ~(done[:-1] & done[1:])
        hashes = longer(hashes[:-1], words[size:])


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """The slots of phrases, as a bitmap of SLOTS bits."""

    def slots(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1))
            for lang in pc.unique(batch.column(0)).to_pylist():
                for size in pc.unique(sizes).to_pylist():
                    own = batch.column(1).filter(pc.and_(pc.equal(batch.column(0), lang), pc.equal(sizes, size)))
                    words = own.flatten().to_numpy().view(np.uint64).reshape(-1, size)
                    hashes = np.full(len(words), lang_hash(lang))
                    for word in words.T:
                        hashes = longer(hashes, word)
                    yield pa.record_batch([pa.array((hashes % np.uint64(SLOTS)).view(np.int64))], names=["slot"])

    slot = phrases.select("lang", "words").mapInArrow(slots, "slot long")
    parts = slot.groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits"))
    out = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.toLocalIterator():
        first = row["part"] * BITMAP_BITS // 8
        out[first:first + BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, least: int, longest: int, proposed: np.ndarray) -> DataFrame:
    """Every phrase of up to `longest` words that occurs `least` times or more: lang, words (hashes) and n.

    `docs` has lang and text. Any proposals give the same result; good ones save passes.
    """
    context, found, before = docs.sparkSession.sparkContext, [], None
    while True:
        shared = context.broadcast((packed(proposed), packed(before)))

        def count(batches, shared=shared):
            bitmaps = [unpacked(data) for data in shared.value]
            for batch in batches:
                for lang, texts in by_lang(batch):
                    yield from count_slice(lang, texts, longest, *bitmaps)
            release_memory()

        counts = docs.mapInArrow(count, COUNTS).groupBy("lang", "words").agg(F.sum("n").alias("n"))
        found.append(checkpointed(counts.where(F.col("n") >= least)))
        shared.destroy()
        size = F.size("words")
        before, proposed = proposed, proposed | bitmap_of(found[-1].where((size > 0) & (size < longest)))
        if np.array_equal(before, proposed):
            return reduce(DataFrame.union, found)


def spelled_out(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """word (hash) and spelling of every word of the phrases."""
    single = phrases.select("lang", F.explode("words").alias("word")).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(
        packed(bitmap_of(single.select("lang", F.array("word").alias("words")))))

    def spell(batches):
        wanted = unpacked(shared.value)
        for batch in batches:
            for lang, texts in by_lang(batch):
                data, at = text_bytes(texts)
                plain = data.translate(PHRASE_WORDS)
                words, first = np.unique(hash_words(plain, at)[0], return_index=True)
                seed = np.full(len(words), lang_hash(lang))
                hit = holds(wanted, longer(seed, words))
                starts, stops = word_bounds(plain, at)
                spellings = [plain[starts[i]:stops[i]].decode() for i in first[hit]]
                yield pa.record_batch([pa.array(words[hit].view(np.int64)), pa.array(spellings, pa.string())],
                                      names=["word", "spelling"])
        release_memory()

    spellings = docs.mapInArrow(spell, "word long, spelling string")
    return spellings.groupBy("word").agg(F.min("spelling").alias("spelling"))


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that no longer phrase mostly covers, with their weakest cut.

    Cut in two, a phrase that occurs a times scores 2,000,000 a / (l + r), rounded down, where l and r count its
    parts. The lowest score counts, of equal ones the first. A phrase goes when a longer one that
    contains it occurs at least 0.8 times as often.
    """
    size = F.size("words")
    several = phrases.where(size > 1).withColumnRenamed("n", "a")
    shorter = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda start: F.slice("words", start, k)))))
    covers = several.where(size > 2).select("lang", shorter.alias("words"), "a").groupBy("lang", "words").agg(
        F.max("a").alias("longer"))
    kept = several.join(covers, ["lang", "words"], "left").where("longer is null or 5 * longer < 4 * a")
    cuts = kept.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("words", 1, F.col("cut")).alias("left"),
        F.slice("words", F.col("cut") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))")
    return (cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "words", "a", "best.*"))


def top_phrases(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000,
                sample: float = 0.125, groups: int = 64) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n (all words of the language) and score.

    Ordered by score, then a (both descending), then the phrase. A null lang is `und`. Null and empty texts hold no
    words. Repeated rows count as often as they stand there. Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    none = np.zeros(SLOTS // 8, np.uint8)
    # What the sample should hold of a phrase that is just frequent. A lower bar would propose many phrases that are
    # not, and the border grows with them; a later pass finds what the sample misses.
    guess = frequent_phrases(texts.sample(sample, seed=1), max(2, round(least * sample)), longest, none)
    size = F.size("words")
    phrases = checkpointed(frequent_phrases(
        texts, least, longest, bitmap_of(guess.where((size > 0) & (size < longest)))))
    order = [F.desc("score"), F.desc("a")]
    # The best of each of many groups first, so that no task sorts a whole language.
    near_top = scored_phrases(phrases)
    for keys in (["lang", F.pmod(F.xxhash64("words"), F.lit(groups))], ["lang"]):
        near_top = near_top.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= top)
    near_top = checkpointed(near_top)
    words = near_top.select("lang", "words", F.posexplode("words").alias("position", "word"))
    spelled = (words.join(spelled_out(texts, near_top), "word").groupBy("lang", "words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "spelling"))),
                                 lambda w: w["spelling"]), " ").alias("phrase")))
    totals = phrases.where(size == 0).select("lang", "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (near_top.drop("rank").join(spelled, ["lang", "words"]).join(totals, "lang")
            .withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
