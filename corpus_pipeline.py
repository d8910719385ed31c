"""Turn raw documents into a training mix.

Every stage takes the session, the documents its predecessor kept and the folder with the
other tables. ``run`` writes each stage's result under the session's checkpoint folder and reads
it again, so no later failure repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossbar.config import scratch_dir
from crossbar.llm import decontamination, jobs, ngram_join, quality_classifier, secret_scan, source_mixing


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until the documents have no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused(docs, "_quality")
    return quality_classifier.score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).select(*docs.columns)


def _same_row(docs: DataFrame, others: DataFrame) -> Column:
    """Whether a document has the id and text that ``others`` names by ``doc_id`` and ``text_key``."""
    return docs["doc_id"].eqNullSafe(others["doc_id"]) & (F.xxhash64(docs["text"]) == others["text_key"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones, and all without words."""
    found = ngram_join.similar_documents(docs)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    chosen = (
        found.where("component is not null")
        .groupBy("component")
        .agg(F.min(place).alias("chosen"))
        .select("chosen.doc_id", "chosen.text_key")
    )
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    copy = _unused(docs, "_copy")
    number = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1)))
    rows = docs.where(~wordless)
    kept = rows.join(chosen, _same_row(rows, chosen), "left_semi").withColumn(copy, number).where(F.col(copy) == 1)
    return kept.select(*docs.columns).unionByName(docs.where(wordless))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    items = decontamination.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = decontamination.find_benchmark_items(docs, items).select("doc_id", "text_key").distinct()
    return docs.join(leaks, _same_row(docs, leaks), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the documents' texts; all documents stay."""
    masked = secret_scan.mask_secrets(docs, secret_scan.train_secret_model())
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for."""
    return source_mixing.take_mix(source_mixing.mix_sources(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
