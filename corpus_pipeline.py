"""From crawled documents to a training mix, in five stages that each read the last one's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm import decontamination, language, lines, mixing, near_duplicates
from flatlog.llm.queries import source_weights
from flatlog.session import stored

#: Percent of their shingles that two documents have in common if only one of them is to stay.
LEAST_COMMON_PERCENT = 80


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns a stage uses; all others are put away in one, ``other_columns``.

    So no column of the documents is taken for one that an operator adds.
    """
    others = [name for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *(F.col(f"`{name}`") for name in others)).alias("other_columns"))


def unpacked(found: DataFrame, docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs``, from a result on its packed form."""
    return [found[name] if name in used else found["other_columns"][name].alias(name) for name in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in missing labels as far as others tell the languages.

    Repeated rows all stay, and so do all columns, whatever their names.
    """
    written = packed(docs.where(F.col("text").rlike(r"\p{L}")), "text", "lang")
    found = language.identify_language(written, language.language_prototypes(docs.select("text", "lang")))
    known = F.nullif("lang_pred", F.lit(language.UNKNOWN))
    found = found.withColumn("lang", F.coalesce("lang", known))
    return found.select(unpacked(found, docs, "text", "lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents of which nothing is left.

    Repeated rows count as one document and stay.  ``n_chars`` is updated if there is one.
    """
    kept = lines.remove_repeated_lines(packed(docs, "doc_id", "text"))
    kept = kept.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    result = kept.select(unpacked(kept, docs, "doc_id", "text"))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, if any has an id.

    Ids may be null or repeated, so each row gets a key of its own.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Written first, so that a row has the same number whenever it is read.
    rows = stored(packed(docs, "doc_id", "text").withColumn("row_key", key), "rows")
    groups = near_duplicates.group_near_duplicates(rows, doc_id="row_key", least_percent=LEAST_COMMON_PERCENT)
    dropped = groups.where("not kept").select(F.col("doc_id.number").alias("dropped"))
    kept = rows.join(dropped, F.col("row_key.number") == F.col("dropped"), "left_anti")
    return kept.select(unpacked(kept, docs, "doc_id", "text"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item, or are a short item as a whole.

    Each row is judged alone, so repeated rows stay or go together.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(packed(docs, "text"), benchmark, short_items_anywhere=False)
    found = found.where(F.size("hit_spans") == 0)
    return found.select(unpacked(found, docs, "text"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the mix, with the number of copies that it takes of each.

    Adds ``size``, ``source_size``, ``target``, ``taken`` and ``copies``; where the documents have a
    column of that name, the new one's name starts with ``mix_``.
    """
    used = ("doc_id", "text", "source")
    mixed = mixing.mix_sources(packed(docs, *used), source_weights(docs)).where("taken > 0")
    mixed = mixed.withColumn("copies", (F.col("taken") / F.col("size")).cast("int"))
    added = ("size", "source_size", "target", "taken", "copies")
    names = [f"mix_{name}" if name in docs.columns else name for name in added]
    return mixed.select(*unpacked(mixed, docs, *used), *(F.col(x).alias(y) for x, y in zip(added, names, strict=True)))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
