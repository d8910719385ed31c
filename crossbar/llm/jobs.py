"""Jobs that apply the operators to whole tables.

Each takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossbar.config import scratch_dir
from crossbar.llm import decontamination, licence_scan, line_rules, main_text, ngram_join, quality_classifier, secret_scan, source_mixing, token_files, token_ids, whitening


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id: str | Column) -> Column:
    """Whether a document's label is kept from training, to measure with."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """A classifier that knows only documents labelled good, and no held-out rows at all."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    return quality_classifier.train_quality_model(docs.where(~held_out("doc_id")), good.where(~held_out("doc_id")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    items = decontamination.split_items(_table(spark, sf_dir, "benchmark"))
    return decontamination.find_benchmark_items(_table(spark, sf_dir, "documents"), items).drop("text_key")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality and say which ones were held out from training."""
    docs = _table(spark, sf_dir, "documents")
    model = quality_model(docs, _table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model, score_col="score", keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, for sources weighted 5, 2 and 1 in turn."""
    mixed = source_mixing.mix_sources(_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
        "source",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.similar_documents(_table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line-by-line quality rules over every document."""
    return line_rules.line_quality(_table(spark, sf_dir, "documents"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licence_scan.find_licences(_table(spark, sf_dir, "documents"), licence_scan.train_licence_model())


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in documents."""
    return secret_scan.find_secrets(_table(spark, sf_dir, "documents"), secret_scan.train_secret_model())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages"), main_text.train_content_model())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    rows = _table(spark, sf_dir, "embeddings")
    return whitening.whiten(rows, whitening.fit_whitening(rows))


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files, in the order of ids, and list the documents read back.

    ``tokenizer`` is a tokenizer's file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_dir(spark, "token-files")
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    short = docs.where(F.octet_length("text") < token_files.SAMPLE_BYTES).orderBy(F.xxhash64("text")).limit(token_files.SAMPLE_DOCS)
    dictionary = token_files.train_dictionary(token_ids.encode_texts(short, tokenizer))
    # Texts are sorted before they are encoded: sorting reads its input twice.
    token_files.write_token_files(docs.orderBy("doc_id", F.xxhash64("text")), path, dictionary, tokenizer)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
