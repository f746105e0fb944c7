"""Mixing document sources to target weights by systematic sampling.

Every document of a source is expected equally often, target / size of the
source. The expected copies are summed up within the source, shifted by one
random offset, and a document is taken once for each whole number that its
part of the sum crosses. Documents are summed up in order of size, so each
source comes close to its target whatever the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import unit_hash
from ledgerlens.llm.common import WORD, checkpointed


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Adds `target` to one row per source with its `source_size`.

    Sources share the sum of all sizes by weight. A target stops at `most`
    times the source's size, and the others share what it leaves. In order of
    that limit per unit of weight, the limited sources come first, so running
    sums tell where sharing by weight starts.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn(
        "weight", F.element_at(choice, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    limited = weighted.withColumn("limit", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unit = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(after))
    shared = limited.withColumn("unit", unit).withColumn("full", F.col("limit") <= F.col("unit") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(),
                                                  "source", "unit"))).over(everything)["unit"]
    return shared.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))) \
        .select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    One row per document: doc_id, source, size (words; 0 for a null text),
    source_size, target and copies. `weights` go to the sources in code-point
    order, repeating, with the null source last. The offsets depend on the
    seed and the source's name only, so reruns agree. Documents with the same
    doc_id count each for itself. A source without words has target 0.
    """
    # The narrow rows are written once; sampling their ranges does not read texts again.
    sized = checkpointed(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    # Ranges of (source, size) spread a large source over many tasks. They are
    # written too, so both uses below see each document in the same range.
    ranged = checkpointed(
        sized.withColumn("shuffled", F.xxhash64("doc_id"))
        .repartitionByRange("source", "size", "shuffled")
        .withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("source", "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .withColumnsRenamed({"source": "of", "range": "at"}))
    inside = Window.partitionBy("source", "range").orderBy("size", "shuffled", "doc_id")
    ranked = (ranged.withColumn("rank", F.row_number().over(inside))
              .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
              .drop("of", "at", "n"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = unit_hash(seed, F.coalesce("source", F.lit("")))
    position = F.col("before") + F.col("rank")
    copies = F.floor(offset + rate * position) - F.floor(offset + rate * (position - 1))
    return (ranked.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    copies.alias("copies")))
