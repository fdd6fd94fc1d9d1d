"""Jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import chat_format, decontamination, filter_audit, html_text, language_id, line_dedup, mixing, near_duplicates, quality, token_counts, token_files, vector_search
from ledgerlens.session import materialize, new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many shared lines were dropped and the checksum of the kept text."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, those inside benchmark passages, and the benchmark items found."""
    return summarise_overlap(*decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")))


def summarise_overlap(sizes: DataFrame, matches: DataFrame) -> DataFrame:
    """Covered words and items per document; overlapping matches count once."""
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    found = matches.groupBy("id").agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    step = "(acc, x) -> named_struct('n', acc.n + greatest(0, x.stop - greatest(x.start, acc.upto)), 'upto', greatest(acc.upto, x.stop))"
    hit = F.expr(f"aggregate(spans, named_struct('n', 0, 'upto', 0), {step}, acc -> cast(acc.n as long))")
    items = F.coalesce("items", F.array().cast("array<string>"))
    out = sizes.join(found.withColumn("n_hit", hit), "id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
    return out.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents that are not held out."""
    return score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents that are not held out, calibrate on a third of them, score all.

    Without anything to train or calibrate on, every score is 0.5, ``predicted``
    is 0 and ``calibrated`` is false.
    """
    statistics = materialize(quality.with_statistics(documents))
    known = statistics.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").filter(~held_out(F.col("doc_id")))
    calibrate = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3
    model = quality.train(known.filter(~calibrate), known.filter(calibrate))
    scored = quality.score_quality(statistics, model)
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), F.lit(model.calibrated).alias("calibrated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    trees = language_id.train(documents.filter(~held_out(F.col("doc_id"))))
    found = language_id.identify_language(documents, trees)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, on whole-number components."""
    return match_scaled(_table(spark, data_dir, "embeddings"))


def match_scaled(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Scale components by 256, round down, and search; vectors with a missing or non-finite component are left out."""
    wide = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = wide.filter("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    scaled = finite.withColumn("embedding", F.expr("transform(embedding, x -> floor(256 * x))"))
    return vector_search.top_matches(scaled, scaled.filter(F.col("vec_id") % every == 0), k)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into record files and list what the files hold."""
    return tokenise(_table(spark, data_dir, "documents"))


def tokenise(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write record files under the shared folder, read them back and return their index."""
    folder = new_folder(documents.sparkSession, "token-files")
    token_files.write_token_files(documents, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    index = token_files.with_starts(materialize(token_files.offset_index(documents.sparkSession, folder)))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which are longer than a context of 2,048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source of documents, at every step of every order."""
    return audit_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Run the five filters over whole texts and compare all their orders."""
    facts = filter_audit.text_facts(documents)
    return filter_audit.audit_filters(facts, filter_audit.failing_rows(facts), labels)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return checksums of their turns and of the text under the loss mask."""
    back = chat_format.read_conversations(chat_format.format_conversations(conversations))
    turns = F.expr("array_join(transform(turns, x -> concat(x.role, '\n', x.text, '\n')), '')")
    digest = [F.sha2(x.cast("binary"), 256) for x in (turns, F.col("loss_text"))]
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest[0].alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"), digest[1].alias("loss_sha256"), "formatted_chars")
