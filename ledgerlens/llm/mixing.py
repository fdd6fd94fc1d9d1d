"""Mix sources to target weights by cutting each source at an exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the random keys within a source; each is summed and sorted by itself.
KEY_RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by space or control characters 9 to 13; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size).

    Sources in code point order, null last, take the weights in turn. Targets
    are in proportion to the weights and add up to ``share`` of all sizes,
    except that none exceeds ``max_epochs`` times its source's size: with the
    sources ordered by how soon they reach that limit, the level (target per
    unit of weight) of the others is the largest that any prefix of full
    sources leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    table = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / weight_left)
    return table.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything))).select("source", "source_size", "target")


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    Every document gets a key hashed from its id. Within a source, documents
    stand in key order; running sums of their sizes come from the sums of key
    ranges and a sort inside each range. A source's target is spent on whole
    passes over the source, then on documents in key order until it is
    reached; the last one gives only the words still missing. A document thus
    gives at most ``max_epochs`` times its size, and reruns give the same mix.

    Returns id, size (words), source, source_size, target and taken for every
    row; other columns are ignored. A null or empty text has size 0, a null
    source is a source of its own, and repeated rows each count.
    """
    sized = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    key = F.xxhash64(F.col("id"), F.lit(seed))
    sized = sized.withColumn("key", key).withColumn("range", F.pmod(F.shiftrightunsigned("key", 32), F.lit(KEY_RANGES)).cast("int"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, max_epochs)
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(ahead), F.lit(0)))
    ranges = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.source", "range", "before_range", "source_size", "target")

    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before_here", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.alias("d").join(ranges.alias("r"), F.expr("d.source <=> r.source AND d.range = r.range"), "left")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("before_range") - F.col("before_here")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return joined.select(F.col("id").alias(id_column), "size", F.col("d.source").alias(source_column), "source_size", "target", taken.cast("long").alias("taken"))
