"""Reports over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.llm import (
    archive,
    decontamination,
    fill_in_middle,
    html_text,
    language,
    language_model,
    lines,
    mixing,
    near_duplicates,
    nearest,
    phrases,
    repeated_text,
)
from flatlog.session import fresh_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items found."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, _table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, span: n + span.after - span.first)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    return documents.select("source").distinct().withColumn("weight", place % 3 + 1)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix as large as the corpus takes of each document."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents, source_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records and describe the records as read back."""
    folder = fresh_folder(spark, "archive")
    archive.write_archive(_table(spark, sf_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select(
        archive.header("Page-ID").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        archive.header("WARC-Type").alias("record_type"),
        archive.header("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", language.held_out("doc_id", 5).alias("held_out")
    )
    prototypes = language.language_prototypes(documents.where("not held_out"))
    found = language.identify_language(documents.drop("lang"), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_main_text(_table(spark, sf_dir, "pages"))
    return found.select("page_id", "url", "text", "n_chars")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a language model learnt from nine tenths of them."""
    scored = language_model.score_texts(_table(spark, sf_dir, "documents"), ~language.held_out("doc_id", 10))
    return scored.withColumn("is_training", ~F.col("is_training")).withColumnRenamed("is_training", "held_out")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth one, in steps of 1/256."""
    embeddings = _table(spark, sf_dir, "embeddings")
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform(values, lambda x: F.floor(x * 256))
    return nearest.top_k(embeddings.where(finite).select("vec_id", steps.alias("vector")), "vec_id % 50 = 0", 5)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, sf_dir, "documents"), least_percent=85)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines that every document loses because they nearly repeat an earlier line."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = lines.remove_repeated_lines(documents)
    return kept.select(
        "doc_id", "removed_lines", F.size("removed_lines").alias("n_removed"), F.length("text").alias("n_chars_kept")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = repeated_text.remove_repeated_text(documents)
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )


def bound_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words belong together most."""
    return phrases.collocations(_table(spark, sf_dir, "documents").select("text", "lang"))


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the one restored from it."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    moved = fill_in_middle.fill_in_middle(documents)
    return moved.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text().cast("binary"), 256).alias("restored_sha256"),
    )
