"""Language-model scores from Brown-style word classes.

The probability of a word is that of its class after the previous word's class,
times the word's share of its class. Exchange clustering assigns the most
frequent words to classes: each word moves to the class that raises the
likelihood of the class bigrams most, until none moves. Every other word then
joins the class that raises this likelihood most, by the classes of its
neighbours in the whole corpus. Words and their classes lie in a distributed
table; only the most frequent ones travel with the tasks.

Each class keeps a share for words without a count. What follows such a word has
the probability of its class alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed, release_memory, slices, texts_of
from ledgerlens.llm.words import hashed_words

# Hash that stands for the end of a text, which counts as a token.
END = np.uint64(0)
# Units after the clustered words, and classes after theirs while they are clustered: other frequent words, rare words, and the end.
EXTRA = 3


@dataclass
class ClassModel:
    """Classes of all counted words, with the end and words without a count as the last two classes.

    `words` are the sorted hashes of frequent words and the end, with their `counts` and `classes`; `vocabulary`
    has word, n and class of all. `sizes` and `transition` are log10 values.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray
    transition: np.ndarray
    vocabulary: DataFrame
    tokens: int
    distinct: int


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text starts."""
    words, first = hashed_words(texts)
    return np.insert(words, first[1:], END), first[:-1] + np.arange(len(first) - 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token (by hash) occurs."""

    def count(batches):
        for batch in batches:
            for first, last in slices(batch.column(0)):
                words, counts = np.unique(tokens_of(batch.column(0)[first:last])[0], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])
        release_memory()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def look_up(known: np.ndarray, values: np.ndarray, words: np.ndarray, default) -> np.ndarray:
    """values of the known words, `default` for others."""
    distinct, order = np.unique(words, return_inverse=True)
    at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
    return np.where(known[at] == distinct, values[at], default)[order]


def count_bigrams(docs: DataFrame, known: np.ndarray, units: np.ndarray, size: int) -> np.ndarray:
    """size x size counts of neighbouring units over all texts."""

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                words, _ = tokens_of(batch.column(0)[first:last])
                # A text starts after an end, so the texts of a slice can follow each other.
                unit = np.append(size - 1, look_up(known, units, words, size - 2))
                total += np.bincount(unit[:-1] * size + unit[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    # At most size x size rows, whatever the corpus.
    rows = (docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair")
            .agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size * size, np.int64)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(size, size)


def entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(bigrams: np.ndarray, classes: int, movable: int, sweeps: int = 8) -> np.ndarray:
    """Class of each unit; the first `movable` units are clustered, others keep a class of their own."""
    units = len(bigrams)
    of = np.append(np.arange(movable) % classes, classes + np.arange(units - movable))
    size = classes + units - movable
    member = np.zeros((units, size))
    member[np.arange(units), of] = 1
    grid = member.T @ bigrams @ member
    ahead, behind = bigrams @ member, bigrams.T @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(movable):
            old, twice = of[word], bigrams[word, word]
            right, left = ahead[word].copy(), behind[word].copy()
            right[old] -= twice
            left[old] -= twice
            grid[old] -= right
            grid[:, old] -= left
            grid[old, old] -= twice
            rows, columns = grid[:classes], grid[:, :classes].T
            corner = np.arange(classes)
            gain = (entropy_terms(rows + right) - entropy_terms(rows)
                    + entropy_terms(columns + left) - entropy_terms(columns))
            own = grid[corner, corner]
            joint = (entropy_terms(own + right[corner] + left[corner] + twice) - entropy_terms(own)
                     - gain[corner, corner])
            starts, ends = rows.sum(axis=1), columns.sum(axis=1)
            cost = (entropy_terms(starts + right.sum() + twice) - entropy_terms(starts)
                    + entropy_terms(ends + left.sum() + twice) - entropy_terms(ends))
            new = int(np.argmax(gain.sum(axis=1) + joint - cost))
            grid[new] += right
            grid[:, new] += left
            grid[new, new] += twice
            if new != old:
                moved += 1
                of[word] = new
                for table, counts in ((ahead, bigrams[:, word]), (behind, bigrams[word])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if not moved:
            break
    return of


def count_neighbours(docs: DataFrame, known: np.ndarray, kinds: np.ndarray, size: int) -> DataFrame:
    """word and its neighbours (kind, n) for each word that is not clustered.

    Of the `size` kinds the last EXTRA are not clusters. Kinds in front of the word count from `size` on.
    """

    def count(batches):
        for batch in batches:
            for first, last in slices(batch.column(0), 4_000_000):
                words, _ = tokens_of(batch.column(0)[first:last])
                kind = look_up(known, kinds, words, size - 2)
                at = np.flatnonzero((kind >= size - EXTRA) & (words != END))
                own, word = np.unique(words[at], return_inverse=True)
                # A text starts after an end and stops with one.
                beside = np.concatenate([kind[at + 1], size + np.append(size - 1, kind)[at]])
                pairs, counts = np.unique(np.tile(word, 2) * (2 * size) + beside, return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(own) + 1) * (2 * size)), pa.int32())
                both = pa.array(counts * (2 * size) + pairs % (2 * size), pa.int32())
                yield pa.record_batch([pa.array(own.view(np.int64)), pa.ListArray.from_arrays(ends, both)],
                                      names=["word", "both"])
        release_memory()

    # One row for each word of a slice, with kind and count in one number, is less to shuffle than one for each pair.
    return (docs.select("text").mapInArrow(count, "word long, both array<int>").repartition("word")
            .select("word", F.explode("both").alias("both"))
            .select("word", (F.col("both") % (2 * size)).alias("kind"), F.floor(F.col("both") / (2 * size)).alias("n"))
            .groupBy("word", "kind").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("kind", "n")).alias("neighbours")))


def best_classes(grid: np.ndarray, classes: int, first: np.ndarray, kind: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class that each word joins with the highest likelihood of the class bigrams in `grid`.

    A word's neighbours, as in `count_neighbours`, start at `first`.
    """
    table = np.concatenate([grid[:classes].T, grid[:, :classes]])
    gain = np.add.reduceat(entropy_terms(table[kind] + n[:, None]) - entropy_terms(table)[kind], first)
    # Each occurrence has one neighbour on either side.
    total = np.add.reduceat(n, first)[:, None] / 2
    for sums in (grid[:classes].sum(axis=1), grid[:, :classes].sum(axis=0)):
        gain -= entropy_terms(sums + total) - entropy_terms(sums)
    return gain.argmax(axis=1)


def join_classes(neighbours: DataFrame, grid: np.ndarray, classes: int) -> DataFrame:
    """word and class of the words of `count_neighbours`."""

    def choose(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column(1)
                values = lists.flatten()
                first = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
                best = best_classes(grid, classes, first, values.field(0).to_numpy(), values.field(1).to_numpy())
                yield pa.record_batch([part.column(0), pa.array(best, pa.int32())], names=["word", "class"])

    return neighbours.select("word", "neighbours").mapInArrow(choose, "word long, class int")


def rare_tokens(tokens: np.ndarray, starts: np.ndarray, kind: np.ndarray, end: int) -> list[pa.Array]:
    """Each text's tokens without a known class (kind -1), and their places.

    A place holds the position and, in its two lowest bytes, the classes before
    and behind plus 1. Thus 0 stands for another such token.
    """
    at = np.flatnonzero(kind < 0)
    # Each text starts after an end and stops with one, whose class is known.
    places = (at << 16) + (np.append(end, kind)[at] + 1 << 8) + kind[at + 1] + 1
    ends = pa.array(np.searchsorted(at, np.append(starts, len(tokens))), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (tokens[at].view(np.int64), places)]


def with_classes(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """row and tokens (place, class, n) for texts with row, word and place as `rare_tokens` gives them."""
    return (texts.select("row", F.inline(F.arrays_zip("word", "place"))).join(vocabulary, "word", "left")
            .groupBy("row").agg(F.collect_list(F.struct("place", "class", "n")).alias("tokens")))


def pairs_of_rare(lists: pa.Array, unseen: int) -> tuple[np.ndarray, ...]:
    """Tokens of `with_classes` in order: text, count, class, class before and class behind.

    The class behind is -1 if the next token is in the list itself.
    """
    values = lists.flatten()
    place, kind, n = (values.field(i).fill_null(default).to_numpy(zero_copy_only=False).astype(np.int64)
                      for i, default in enumerate((0, unseen, 0)))
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    order = np.lexsort((place, text))
    place, kind, n = place[order], kind[order], n[order]
    before = (place >> 8 & 255) - 1
    return text, n, kind, np.where(before < 0, np.append(0, kind[:-1]), before), (place & 255) - 1


def count_class_bigrams(docs: DataFrame, words: np.ndarray, classes: np.ndarray, vocabulary: DataFrame,
                        end: int) -> np.ndarray:
    """Counts of neighbouring classes over all texts, the end included."""
    size = end + 1

    def known(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                tokens, _ = tokens_of(batch.column(0)[first:last])
                kind = look_up(words, classes, tokens, -1)
                before = np.append(end, kind[:-1])
                both = (before >= 0) & (kind >= 0)
                total += np.bincount(before[both] * size + kind[both], minlength=size * size)
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total)], names=["pair", "n"])
        release_memory()

    def rare(batches):
        for batch in batches:
            for first, last in slices(batch.column(0)):
                tokens, starts = tokens_of(batch.column(0)[first:last])
                kind = look_up(words, classes, tokens, -1)
                yield pa.record_batch(rare_tokens(tokens, starts, kind, end), names=["word", "place"])
        release_memory()

    def looked_up(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            _, _, kind, before, behind = pairs_of_rare(batch.column(0), end)
            total += np.bincount(before * size + kind, minlength=size * size)
            shut = behind >= 0
            total += np.bincount(kind[shut] * size + behind[shut], minlength=size * size)
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total)], names=["pair", "n"])
        release_memory()

    # Reading the texts twice takes less room than keeping their rare tokens.
    texts = docs.select("text").mapInArrow(rare, "word array<long>, place array<long>")
    tokens = with_classes(texts.withColumn("row", F.monotonically_increasing_id()), vocabulary).select("tokens")
    fields = "pair long, n long"
    pairs = docs.select("text").mapInArrow(known, fields).union(tokens.mapInArrow(looked_up, fields))
    # At most one row for each pair of classes.
    rows = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    grid = np.zeros(size * size)
    grid[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return grid.reshape(size, size)


def log_tables(grid: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 probabilities of each class after each, with words without a count as one more class."""
    smooth = (grid + 0.5) / (grid.sum(axis=1, keepdims=True) + 0.5 * len(grid))
    alone = (grid.sum(axis=0) + 0.5) / (grid.sum() + 0.5 * len(grid))
    rows = np.vstack([smooth, alone])
    # The end is a class without a share for other words.
    return np.log10(np.column_stack([rows, (rows[:, :-1] / sizes[:-1]).sum(axis=1)]))


def fit_class_model(docs: DataFrame, clustered: int = 600, classes: int = 40,
                    frequent: int = 1 << 17) -> ClassModel:
    """Count all tokens of `docs`, and give each word one of the `classes`.

    The `clustered` most frequent words are exchanged between the classes; all others join them.
    `frequent` words travel with the tasks; the counts and classes of all
    others stay in a distributed table.
    """
    docs = texts_of(docs)
    counted = checkpointed(count_tokens(docs))
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.where(F.col("word") != 0).orderBy(F.desc("n"), "word").limit(clustered).toArrow()
    words = np.append(top["word"].to_numpy().astype(np.int64).view(np.uint64), END)
    clustered = len(words) - 1
    units = np.append(np.arange(clustered), clustered + EXTRA - 1)
    order = np.argsort(words)
    words, units = words[order], units[order]
    bigrams = count_bigrams(docs, words, units, clustered + EXTRA)
    classes = min(classes, max(1, clustered))
    of = exchange_classes(bigrams, classes, clustered)
    grid = np.zeros((classes + EXTRA, classes + EXTRA))
    np.add.at(grid, (of[:, None], of[None, :]), bigrams)

    kinds = of[units]
    joined = join_classes(count_neighbours(docs, words, kinds, classes + EXTRA), grid, classes)
    chosen = docs.sparkSession.createDataFrame(
        [(int(w), int(min(k, classes))) for w, k in zip(words.view(np.int64), kinds, strict=True)],
        "word long, class int")
    vocabulary = checkpointed(counted.join(joined.union(chosen), "word"))
    sizes = np.ones(classes + 1)
    for row in vocabulary.groupBy("class").agg((F.sum("n") + F.count("*") + 1).alias("size")).collect():
        sizes[row["class"]] = row["size"]
    top = vocabulary.where(F.col("word") != 0).orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    ends = vocabulary.where(F.col("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sizes[classes] = ends + 1
    words = np.append(top["word"].to_numpy().astype(np.int64).view(np.uint64), END)
    order = np.argsort(words)
    words, counts = words[order], np.append(top["n"].to_numpy(), ends)[order]
    kinds = np.append(top["class"].to_numpy(), classes)[order].astype(np.int64)
    transition = log_tables(count_class_bigrams(docs, words, kinds, vocabulary, classes), sizes)
    return ClassModel(words, counts, kinds, np.log10(np.append(sizes, 1)), transition, vocabulary, tokens, distinct)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probabilities of every whole text.

    One row per document: doc_id, n_tokens (words and one end), n_known (tokens with a count), base_score
    (add-one unigram model of the same counts) and score (the class model).
    A null text is empty and consists of its end. The perplexity of a text is
    10 ^ (-score / n_tokens).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.words, model.counts, model.classes, model.sizes, model.transition))
    unseen = len(model.sizes) - 1
    fields = ("doc_id long, n_tokens long, n_known long, base double, score double, "
              "word array<long>, place array<long>")

    def score(batches):
        words, counts, classes, sizes, transition = shared.value
        for batch in batches:
            for first, last in slices(batch.column(1)):
                tokens, starts = tokens_of(batch.column(1)[first:last])
                at = look_up(words, np.arange(len(words)), tokens, -1)
                kind, count = np.where(at < 0, -1, classes[at]), np.where(at < 0, 0, counts[at])
                before = np.append(unseen - 1, kind[:-1])
                own = np.log10(count + 1.0)
                logs = (np.where((before < 0) | (kind < 0), 0, transition[before, kind])
                        + np.where(kind < 0, 0, own - sizes[kind]))
                yield pa.record_batch([
                    batch.column(0)[first:last], pa.array(np.diff(np.append(starts, len(tokens)))),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(own, starts)), pa.array(np.add.reduceat(logs, starts)),
                    *rare_tokens(tokens, starts, kind, unseen - 1)],
                    names=["doc_id", "n_tokens", "n_known", "base", "score", "word", "place"])
        release_memory()

    def score_rare(batches):
        _, _, _, sizes, transition = shared.value
        for batch in batches:
            text, n, kind, before, behind = pairs_of_rare(batch.column(1), unseen)
            own = np.log10(n + 1.0)
            logs = transition[before, kind] + own - sizes[kind] + np.where(behind < 0, 0, transition[kind, behind])
            sums = [np.bincount(text, values, batch.num_rows) for values in (n > 0, own, logs)]
            yield pa.record_batch([batch.column(0), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                  names=["row", "rare_known", "rare_base", "rare_score"])
        release_memory()

    scored = checkpointed(texts_of(docs).mapInArrow(score, fields)).withColumn(
        "row", F.monotonically_increasing_id())
    rare = with_classes(scored, model.vocabulary).select("row", "tokens").mapInArrow(
        score_rare, "row long, rare_known long, rare_base double, rare_score double")
    none = F.lit(0.0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", none)
         - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", none)).alias("score"))
