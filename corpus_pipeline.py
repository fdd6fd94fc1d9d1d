"""Turn raw documents into a deduplicated, decontaminated, weighted and tokenised training corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables, and returns a table. All but the last return documents
with the columns that they got. Documents are told apart by ``doc_id``: rows
that share one are kept or dropped together, and a row without one is never
dropped by the filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, mixing, near_duplicates
from ledgerlens.llm.queries import score_documents, tokenise
from ledgerlens.session import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose id is not in ``dropped``."""
    return docs.join(dropped.select(F.col(dropped.columns[0]).alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without usable labels it rejects none."""
    scores = score_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.filter("calibrated AND predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _without(docs, groups.filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    _, matches = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, matches)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source reaches its share of words.

    The one document of a source that the budget cuts is taken whole if at
    least half of it was due. Documents without words have no share. Rows that
    share an id get equally many copies; without an id, rows that share source
    and size do.
    """

    def same(source: Column, size: Column) -> list[Column]:
        unnamed = F.col("doc_id").isNull()
        return [F.col("doc_id").alias("_id"), F.when(unnamed, source).alias("_source"), F.when(unnamed, size).alias("_size")]

    due = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_copies")
    taken = mixing.mix_sources(docs).filter("size > 0").groupBy(*same(F.col("source"), F.col("size"))).agg(due).filter("_copies > 0")
    keyed = docs.select("*", *same(F.col("source"), mixing.word_count(F.col("text")))).filter(mixing.word_count(F.col("text")) > 0)
    mixed = keyed.alias("d").join(taken.alias("t"), F.expr("d._id <=> t._id AND d._source <=> t._source AND d._size <=> t._size")).select("d.*", "_copies")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and return the index of their records."""
    return tokenise(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
