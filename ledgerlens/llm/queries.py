"""The training-data operators applied to a folder of tables.

Each function reads `<folder>/<table>.parquet`, runs one operator over the
whole table and returns one row per document, piece or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.class_model import fit_class_model, score_texts
from ledgerlens.llm.common import read_table
from ledgerlens.llm.encoding import tokenizer_file
from ledgerlens.llm.fragments import decoded_ids, encoded_texts
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.nearest import top_inner_products
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.phrases import top_phrases
from ledgerlens.llm.quality import fit_quality_model, score_quality
from ledgerlens.llm.repeats import text_key, texts_without_repeats
from ledgerlens.llm.similar import similar_groups
from ledgerlens.llm.spots import fingerprint, fingerprints, likeness, signatures, with_next
from ledgerlens.llm.token_store import read_token_store, write_token_store
from ledgerlens.session import new_output_dir


def remainder(parts: int) -> Column:
    """A fixed part of the documents, by the checksum of their doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a third of the documents teaches no labels."""
    docs, held_out = read_table(spark, folder, "documents"), remainder(3) == 1
    model = fit_quality_model(docs.where(~held_out), read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-based log probability of each document; a seventh is held out of the counts."""
    docs, held_out = read_table(spark, folder, "documents"), remainder(7) == 2
    model = fit_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document in a new token store."""
    store = new_output_dir(spark, "token_store")
    write_token_store(read_table(spark, folder, "documents"), store, tokenizer_file())
    return read_token_store(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and similar notices in each document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    starts = F.col("phrases.start")
    joined = [F.array_join(F.array_sort(F.array_distinct(labels)), ",") for labels in (
        F.col("phrases.label"), F.concat("phrases.label", "blocks.label"))]
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector."""
    return top_inner_products(read_table(spark, folder, "embeddings"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How a fingerprint changes when half of a text is replaced by the next document's."""
    docs = with_next(fingerprints(read_table(spark, folder, "documents")), ["text", "signatures"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = docs.withColumn("n_chars", F.char_length("text")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half)))
    # Kept as a column of its own, since three results use it.
    edited = edited.withColumn("edited_signatures", F.explode(F.array(signatures(F.col("edited")))))
    return edited.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set and the group of near duplicates it is in."""
    groups = similar_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses because 400 bytes around them repeat somewhere."""
    docs = read_table(spark, folder, "documents")
    left = texts_without_repeats(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha256"))
    own = docs.select("doc_id", text_key().alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                      .alias("n_bytes"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole"))
    none = F.lit(0).cast("long")
    return own.join(left, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("sha256", "whole").alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return top_phrases(read_table(spark, folder, "documents"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to."""
    encoded = encoded_texts(read_table(spark, folder, "documents"), tokenizer_file())
    return decoded_ids(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
