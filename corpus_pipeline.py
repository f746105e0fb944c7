"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns the next stage's documents;
the last returns the packed pieces. `run` writes every stage's result as
Parquet and reads it again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table
from ledgerlens.llm.encoding import tokenizer_file
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import fit_quality_model, keep_good
from ledgerlens.llm.repeats import text_key, texts_without_passages
from ledgerlens.llm.similar import similar_groups
from ledgerlens.session import new_output_dir

# Names a row by all its values, since doc_ids may repeat or be missing.
ROW = "row named by its values"
# Names that no column of the documents has.
KEPT, TIMES = "text without passages", "one for each copy"


def named_rows(docs: DataFrame) -> DataFrame:
    """The distinct rows with their names."""
    return docs.withColumn(ROW, F.xxhash64(*docs.columns)).dropDuplicates([ROW])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Equal rows count once."""
    groups = similar_groups(docs.select(F.xxhash64(*docs.columns).alias("doc_id"), "text"))
    chosen = groups.where("doc_id = component").select(F.col("doc_id").alias(ROW)).distinct()
    return named_rows(docs).join(chosen, ROW, "left_semi").drop(ROW)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of over 50 words that other documents, or they themselves, hold again.

    Null and empty texts stay as they are. n_chars, where there is one, follows the text.
    """
    left = texts_without_passages(docs).select(F.col("key").alias(ROW), F.col("kept").cast("string").alias(KEPT))
    edited = docs.withColumn(ROW, text_key()).join(left, ROW, "left")
    text = F.coalesce(KEPT, "text")
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return edited.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Repeated rows each count, a missing source is a source of its own, and texts without words are sampled like others.
    """
    mix = mix_sources(docs.select(F.xxhash64(*docs.columns).alias("doc_id"), "source", "text"))
    copies = mix.groupBy(F.col("doc_id").alias(ROW)).agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    taken = named_rows(docs).join(copies.select(ROW, F.array_repeat(F.lit(0), F.col("copies")).alias(TIMES)), ROW)
    return taken.select(*docs.columns, F.explode(TIMES).alias(ROW)).drop(ROW)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, out = read_table(spark, folder, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
