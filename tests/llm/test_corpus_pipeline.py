"""The corpus pipeline on small made-up tables, stage by stage and as a whole."""

from __future__ import annotations

import pytest

import corpus_pipeline

from .texts import edited, prose

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long, _key string, copy int"
LEAK = prose(900, 40)
# A made-up token that was never in use.
TOKEN = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"


def _rows() -> list[tuple]:
    texts = [prose(i, 120 + i) for i in range(30)]
    texts += [texts[0], edited(texts[1], 100, 1), f"{texts[2]} {LEAK} {prose(800, 60)}", f'{prose(801, 80)} token = "{TOKEN}"', None, "", " \n"]
    rows = [(i, t, f"s{i % 2}" if i % 9 else None, "en", len(t or ""), "mine", 7) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[6], None, None, None, None, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(_rows(), COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None), (1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 25)) for i in range(33)] + [(None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _after(spark, stage, folder) -> list[tuple]:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return [tuple(r) for r in kept.collect()]


def test_quality_stage_changes_no_row(spark, tables):
    kept = _after(spark, corpus_pipeline.keep_good, tables)
    assert kept and set(kept) <= set(_rows())


def test_one_document_of_each_group_stays(spark, tables):
    kept = _after(spark, corpus_pipeline.keep_one_of_each, tables)
    assert sorted(r[0] for r in kept) == [i for i in range(37) if i not in (30, 31)]
    assert set(kept) <= set(_rows())


def test_documents_with_benchmark_items_go(spark, tables):
    kept = _after(spark, corpus_pipeline.drop_benchmark_leaks, tables)
    assert sorted(kept, key=str) == sorted((r for r in _rows() if r[0] != 32), key=str)


def test_secrets_are_masked_and_all_documents_stay(spark, tables):
    kept = _after(spark, corpus_pipeline.mask_secrets, tables)
    assert len(kept) == len(_rows())
    assert not any(TOKEN in (r[1] or "") for r in kept)
    assert {r for r in _rows() if r[0] not in (33, None)} <= set(kept)


def test_whole_pipeline(spark, tables):
    kept = corpus_pipeline.run(spark, tables).collect()
    assert kept
    assert not {30, 31, 32} & {r["doc_id"] for r in kept}


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
