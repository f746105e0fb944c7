"""Document fingerprints from spot signatures.

A signature is a common word's place in the text, described by the content
words that follow it; common words in between are passed over. Edits to
headings, links or menus rarely touch such chains, so texts that share their
prose share most signatures. Everything here is built from column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed, texts_of

# Common words of English, German, French and Spanish that anchor signatures.
ANCHORS = (
    "the of and to in a is that it for on was as with be by are this at from or an "
    "der die das und zu den von ist mit im ein eine nicht auf für "
    "le la les de des et un une que en du est pour dans par "
    "el los las del y por con una para no se al como").split()
ANCHOR_SIGN = "\u0001"
CHAIN = 2
LEAST_ID = -(1 << 63)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def chains(parts: Column, length: int) -> Column:
    """The first words of each part, continued in the following parts where it is short."""
    none = F.array().cast("array<string>")
    return F.transform(parts, lambda part, i: F.array_join(F.slice(F.concat(
        part, *[F.coalesce(F.get(parts, i + k), none) for k in range(1, length)]), 1, length), " "))


def marked_words(words: Column) -> Column:
    """Arrays of the content words that follow each common word."""
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(ANCHORS), ANCHOR_SIGN).otherwise(w)), " ")
    parts = F.transform(F.split(marked, ANCHOR_SIGN), lambda p: F.split(F.trim(p), " "))
    # What stands before the first common word follows none.
    return F.filter(parts, lambda p, i: (i > 0) & (p[0] != ""))


def signatures(text: Column, length: int = CHAIN) -> Column:
    """Distinct signature hashes of a text, sorted.

    A text without common words takes a signature at every word, one without
    words a signature of its characters, and the empty text none.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    parts = let(words, lambda found: let(marked_words(found), lambda anchored: F.when(
        F.size(anchored) > 0, anchored).otherwise(F.transform(found, lambda w: F.array(w)))))
    found = let(parts, lambda p: F.when(F.size(p) > 0, chains(p, length)).when(text != "", F.array(text))
                .otherwise(F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.xxhash64(s))))


def fingerprint(signature_set: Column) -> Column:
    """The signatures as one string of 16 hexadecimal digits each."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.lower(F.hex(s)), 16, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 1 for two empty ones.

    The smaller set's share of the larger bounds the similarity. Where that is
    below `least`, the sets are not compared and the result is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < large * least), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds next_<column> of the document that follows in doc_id order; the first follows the last.

    Rows are dealt into ranges of doc_id. The first document of each range is
    also sent to the range before it, so every range finds its followers
    without a window over all rows. Documents without a doc_id come first,
    those that share one follow each other in the order of their texts.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID))
    keys = docs.select(key.alias("key"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)])).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]).cast("array<long>")
    part = F.size(F.filter(bounds, lambda b: b < F.col("key")))
    heads = keys.withColumn("part", part).groupBy("part").agg(F.min("key").alias("key"))
    # One row for each range.
    order = Window.orderBy("part")
    last = F.max("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("key", F.coalesce(F.lag("part").over(order), last).alias("before"))
    dealt = (docs.withColumn("key", key).withColumn("part", part).join(F.broadcast(heads), "key", "left")
             .withColumn("at", F.explode(F.filter(F.array(
                 F.struct(F.lit(False).alias("copy"), F.col("part").alias("part")),
                 F.struct(F.lit(True).alias("copy"), F.col("before").alias("part"))),
                 lambda x: x["part"].isNotNull()))))
    inside = Window.partitionBy("at.part").orderBy("at.copy", "key", "text")
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(inside) for c in columns})
            .where(~F.col("at.copy")).drop("key", "part", "before", "at"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, text and signature set of each document; a null text counts as empty."""
    return texts_of(docs).withColumn("signatures", signatures(F.col("text")))


def similar_pairs(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Documents whose signature sets reach a Jaccard similarity of `least`.

    Returns (members, pairs). Members name for each document the smallest
    doc_id with the same signatures; empty texts and repeated rows are alike.
    Pairs (a, b, likeness) link those representatives, a before b, and leave
    none out. A row without doc_id counts as a member but represents others
    only where none of them has one.

    Sets are dealt into bands of length, so wide that similar sets lie in the
    same band or in neighbouring ones. There they meet by their rarest
    signatures: similar sets share at least one of these.
    """
    found = fingerprints(docs).select("doc_id", "signatures")
    classes = checkpointed(found.groupBy("signatures").agg(F.min("doc_id").alias("of"))
                           .withColumn("class", F.xxhash64("signatures")))
    members = found.select("doc_id", F.xxhash64("signatures").alias("class")).join(
        classes.select("class", F.col("of").alias("representative")), "class").drop("class")

    size = F.size("signatures")
    held = classes.select("class", size.alias("size"), F.explode("signatures").alias("signature"))
    # Signatures of a single set link nothing, but they count as its rarest.
    shared = held.groupBy("signature").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = held.join(shared, "signature").groupBy("class", "size").agg(
        F.array_sort(F.collect_list(F.struct("uses", "signature"))).alias("shared"))
    rare = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    alone = F.col("size") - F.size("shared")
    keys = ranked.where(rare > alone).select(
        "class", "size", F.floor(F.log("size") / -math.log(least) + 1e-9).alias("band"),
        F.explode(F.slice("shared", F.lit(1), (rare - alone).cast("int"))["signature"]).alias("signature"))
    sought = keys.select(F.col("class").alias("other"), F.col("size").alias("other_size"), "signature",
                         F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    fits = (F.struct("size", "class") < F.struct("other_size", "other")) & (F.col("size") >= F.col("other_size") * least - 1e-9)
    met = keys.join(sought, ["band", "signature"]).where(fits).select("class", "other").distinct()
    sides = [classes.select(F.col("class").alias(c), F.col("of").alias(f"{c}_of"), F.col("signatures").alias(f"{c}_set"))
             for c in ("class", "other")]
    near = met.join(sides[0], "class").join(sides[1], "other").withColumn(
        "likeness", likeness(F.col("class_set"), F.col("other_set"), least - 1e-9)).where(F.col("likeness") >= least)
    return members, near.select(F.least("class_of", "other_of").alias("a"), F.greatest("class_of", "other_of").alias("b"),
                                "likeness")
