"""Near duplicates and components against brute force."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa

from crossbar.llm import ngram_join
from crossbar.llm.components import connected_components

from .texts import SCHEMA, edited, odd_rows, prose, words


def _roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def _expected(rows: list[tuple]) -> list[tuple]:
    sets = []
    for row in rows:
        found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words(row[1])]
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    root = _roots(len(rows), links)
    ids = {r: min((x[0] for x, s in zip(rows, root, strict=True) if s == r and x[0] is not None), default=None) for r in set(root)}
    return sorted(((x[0], len(s), ids[r]) for x, s, r in zip(rows, sets, root, strict=True)), key=str)


def test_groups_equal_brute_force(spark):
    rows = odd_rows()
    found = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()), key=str) == _expected(rows)


def test_large_families_are_compared_in_blocks(spark):
    rows = odd_rows()
    found = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA), block_documents=3)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()), key=str) == _expected(rows)


def test_blocks_join_texts_of_growing_length(spark):
    grown = prose(3, 400).split()
    rows = [(i, " ".join(grown[: 24 + i * (i + 7) // 5]), None, None, None) for i in range(40)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA), block_documents=4)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()), key=str) == _expected(rows)


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_close_to_the_limit_equal_brute_force(spark):
    random, rows = Random(5), []
    for text in range(12):
        base = prose(100 + text, random.randint(60, 260)).split()
        for version in range(10):
            changed = list(base)
            for at in random.sample(range(len(base)), round(len(base) * random.choice([0.01, 0.02, 0.025, 0.03]))):
                changed[at] = f"x{version}y{at}"
            end = random.choice([0, 0, len(base) // 8, len(base) // 5])
            rows.append((len(rows), " ".join(changed[end:]), None, None, None))
    found = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()), key=str) == _expected(rows)


def test_texts_with_many_copies_send_their_prefix_once(spark):
    base = prose(1, 200)
    rows = [(i, base, None, None, None) for i in range(60)] + [(70, edited(base, 80, 1), None, None, None)]
    seen = spark.sparkContext.broadcast(np.ones(64, dtype=np.uint32))
    described = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "text", "0L as text_key")
    node = described.mapInArrow(ngram_join._describe(5, 64), "doc_id long, text_key long, n_shingles long, node long, block int, counts binary").where("doc_id = 7").first().node
    sent = described.mapInArrow(ngram_join._prefixes(5, 80, seen, spark.sparkContext.broadcast([(node, 7)])), "token long, node long")
    assert sent.groupBy("token", "node").count().where("count > 1").count() == 0
    assert sent.select("node").distinct().count() == 2


def test_tokens_of_one_run_may_span_batches():
    rows = [(1, 0, 5), (1, 0, 5), (1, 0, 6), (1, 1, 4), (2, 0, 1), (3, 3, 1), (3, 3, 2), (3, 5, 8), (3, 5, 9), (3, 9, 3), (4, 0, 9), (4, 0, 9)]
    rows = [(shingle << 8 | level, node) for shingle, level, node in rows]
    for size in range(1, len(rows) + 1):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.record_batch({"token": [t for t, _ in p], "node": [n for _, n in p]}) for p in parts]
        out = sorted((r["token"] >> 8, r["node"], r["hub"]) for b in ngram_join._shared_tokens(iter(batches)) for r in b.to_pylist())
        assert out == [(1, 4, 5), (1, 5, 5), (1, 6, 5), (3, 1, 1), (3, 2, 1), (3, 8, 8), (3, 9, 8)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (1, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(21)] + [(i, 100) for i in range(100, 140)]
