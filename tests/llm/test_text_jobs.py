"""Decontamination, quality, mixing, line rules, licences and secrets on small made-up documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from crossbar.llm import decontamination, licence_scan, line_rules, quality_classifier, secret_scan, source_mixing

from .texts import SCHEMA, odd_rows, prose, words

ASCII_UPPER = {i: i - 32 for i in range(97, 123)}


def _docs(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "s", "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_benchmark_items_are_found_wherever_they_stand(spark):
    items = [(1, prose(50, 40)), (2, prose(51, 15)), (3, prose(52, 300)), (4, None), (5, " . "), (2, prose(51, 15))]
    texts = [f"{prose(60 + i, 90 + i)} {items[i % 3][1].translate(ASCII_UPPER).replace(' ', ' - ')} {prose(70, 50)}" for i in range(6)]
    texts += [prose(s, 400) for s in range(80, 90)] + [None, "", prose(50, 40)[:60]]
    split = decontamination.split_items(spark.createDataFrame(items, "item_id long, text string"))
    for size in (32 << 20, 500):
        found = decontamination.find_benchmark_items(_docs(spark, texts), split, index_bytes=size)
        pairs = Counter((r["doc_id"], r["item_id"]) for r in found.collect())
        assert pairs == {(i, i % 3 + 1): 2 if i % 3 == 1 else 1 for i in range(6)}


def test_items_with_short_answers_are_found(spark):
    items = [(1, "Which river flows through the old town of Vienna?", "Danube"), (2, "Who painted the ceiling of the chapel in Rome?", "Michelangelo Buonarroti"), (3, "Largest planet?", "Jupiter")]
    texts = [f"{prose(i, 80)} {q} Answer: {a.upper()}. {prose(i + 9, 80)}" for i, q, a in items]
    texts += [f"{prose(4, 80)} {items[0][1]} {prose(5, 300)} Danube", f"{items[1][1]} Buonarroti Michelangelo", "Danube", "largest planet, jupiter"]
    found = decontamination.find_benchmark_items(_docs(spark, texts), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (1, 2), (2, 3), (6, 3)]


def test_short_items_of_one_text_are_found(spark):
    items = [(n, " ".join(prose(200 + n, n).split())) for n in range(1, 15)]
    split = decontamination.split_items(spark.createDataFrame(items, "item_id long, text string"))
    texts = [f"{prose(300 + n, 70)} {text} {prose(400 + n, 70)}" for n, text in items]
    found = {(r["doc_id"] + 1, r["item_id"]) for r in decontamination.find_benchmark_items(_docs(spark, texts), split).collect()}
    assert {(n, n) for n, _ in items} <= found


def test_no_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, question string, answer string")
    assert decontamination.find_benchmark_items(_docs(spark, ["a b c"]), none).count() == 0


def test_quality_of_held_back_documents():
    good = [prose(s, 60 + s % 50) for s in range(600)]
    bad = [" ".join(w.upper() + "!!" for w in prose(s, 80).split()) for s in range(1000, 1100)]
    x, y = (quality_classifier.text_features(pa.array(t)) for t in (good, bad))
    model = quality_classifier.fit_model(x[:200], np.concatenate([x[200:500], y[:60]]))
    assert 0.7 < model.prior < 0.95
    assert (model.score(x[500:]) >= 0.5).mean() > 0.97
    assert (model.score(y[60:]) < 0.5).mean() > 0.97


def test_scores_for_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    model = quality_classifier.train_quality_model(docs, docs.where("doc_id < 0"))
    scored = quality_classifier.score_quality(docs, model, score_col="score")
    assert sorted(scored.columns) == sorted(docs.columns)
    assert {r["score"] for r in scored.collect()} == {0.5}


def test_targets_equal_repeated_sharing_out(spark):
    sizes = {"a": 10, "b": 500, "c": 400, "d": 0, "e": 900, None: 50}
    names = [*sorted(x for x in sizes if x), None]
    weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    target, open_, rest = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        level = rest / sum(weights[n] for n in open_)
        over = {n for n in open_ if weights[n] * level > 2 * sizes[n]}
        if not over:
            break
        target |= {n: 2 * sizes[n] for n in over}
        rest -= sum(2 * sizes[n] for n in over)
        open_ -= over
    target |= {n: weights[n] * level for n in open_}
    found = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(target)


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rows = odd_rows() + [(i, prose(i, i % 60), f"s{i % 4}", None, None) for i in range(1000, 3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_sources(docs)
    found = mixed.collect()
    assert len(found) == len(rows)
    taken, largest = Counter(), defaultdict(int)
    for r in found:
        assert r["mix_size"] == len(words(r["text"])) and 0 <= r["mix_copies"] <= 2
        taken[r["source"]] += r["mix_size"] * r["mix_copies"]
        largest[r["source"]] = max(largest[r["source"]], r["mix_size"])
    for r in found:
        assert abs(taken[r["source"]] - r["mix_target"]) <= largest[r["source"]]
    again = source_mixing.mix_sources(docs.repartition(5, "text"))
    key = lambda r: str((r["doc_id"], r["text"], r["source"], r["mix_copies"]))
    assert sorted(map(key, found)) == sorted(map(key, again.collect()))
    assert source_mixing.take_mix(mixed).count() == sum(r["mix_copies"] for r in found)
    assert source_mixing.mix_sources(docs.where("doc_id < 0")).count() == 0


def test_counts_equal_brute_force(spark):
    texts = [r[1] for r in odd_rows()] + ["a b c d e f g h " * 5, "x\ny\nx\n \n \nx", "1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8 9", "# a|b <c>"]
    expected = []
    for i, text in enumerate(texts):
        found, text = words(text), text or ""
        windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
        expected.append((i, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed))
    found = line_rules.line_quality(_docs(spark, texts)).collect()
    assert sorted(tuple(r)[:7] for r in found) == expected


def test_bad_lines_are_removed_before_a_document_is_judged(spark):
    good, menu = "\n".join(prose(s, 25) for s in range(5)), "\n".join(f"{prose(s, 1)} | Home | News | More" for s in range(60))
    notice = "\nSubscribe to our newsletter.\nAll rights reserved."
    kept = {r["doc_id"]: r["kept"] for r in line_rules.line_quality(_docs(spark, [good, good + notice, good + "\n" + menu])).collect()}
    assert kept == {0: True, 1: True, 2: False}


def test_cleaned_texts_lack_their_bad_lines(spark):
    good = f"{prose(1, 25)}\n\n{prose(2, 25)}"
    rows = line_rules.line_quality(_docs(spark, [good + "\nHome | News | More", good, None])).collect()
    assert {r["doc_id"]: r["clean_text"] for r in rows} == {0: good, 1: good, 2: ""}


def test_licences(spark):
    texts = [f"{prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 30)}", "Licensed under CC BY-NC 4.0.", prose(3, 50), None, "", "You need a driving licence."]
    found = licence_scan.find_licences(_docs(spark, texts), licence_scan.train_licence_model()).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(0, 1, "MIT"), (1, 0, "CC-BY-NC")]


BSD = """/*
 * Copyright (c) 2020, The Authors
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:
 */"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""


def test_wrapped_and_dual_licences(spark):
    texts = [
        BSD,
        GPL.format("General", 3),
        GPL.format("General", 2),
        GPL.format("Lesser General", "2.1"),
        GPL.format("Lesser General", 3),
        GPL.format("Affero General", 3),
        "Licensed under the MIT license or the Apache License, Version 2.0.",
        f"{prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 30)}\nReleased under the MIT License.",
    ]
    found = licence_scan.find_licences(_docs(spark, texts), licence_scan.train_licence_model()).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [
        (0, 3, "BSD"), (1, 1, "GPL-3.0"), (2, 1, "GPL-2.0"), (3, 1, "LGPL"), (4, 1, "LGPL"), (5, 1, "AGPL-3.0"),
        (6, 0, "Apache-2.0"), (6, 0, "MIT"), (7, 1, "MIT"), (7, 3, "MIT"),
    ]


SHORT_NOTICES = {
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "# SPDX-License-Identifier: MIT": "MIT",
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0",
    "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided": "ISC",
    "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0": "EPL-2.0",
}


def test_the_classifier_names_the_family(spark):
    docs = _docs(spark, [*SHORT_NOTICES, "SPDX-License-Identifier: LicenseRef-Ours"])
    model = licence_scan.train_licence_model()
    found = licence_scan.find_licences(docs, model).select("doc_id", "family").collect()
    assert sorted(map(tuple, found)) == list(enumerate(SHORT_NOTICES.values()))
    undecided = replace(model, weights=np.zeros_like(model.weights), bias=np.zeros_like(model.bias))
    assert licence_scan.find_licences(docs, undecided).count() == 0


def test_licence_families_of_paragraphs_not_trained_on():
    model = licence_scan.train_licence_model()
    texts, labels = licence_scan.labelled_paragraphs(1000, seed=99)
    named = model.logits(model.matrix(pa.array(texts))).argmax(axis=1)
    assert (named == labels).mean() > 0.93


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials: none of these values was ever in use.
    key, token = "AKIA" + "QZ7RLM2XKD5WPT3V", "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    texts = [f'é{prose(1, 9)} {key} then token = "{token}" end', f"commit {token}", "card 4111111111111111 ok", None, "", prose(5, 300)]
    model = secret_scan.train_secret_model()
    docs = _docs(spark, texts)
    found = secret_scan.find_secrets(docs, model).orderBy("start").collect()
    assert [(r["doc_id"], texts[0][r["start"] : r["end"]]) for r in found] == [(0, key), (0, token)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, model).collect()}
    assert masked == dict(enumerate([texts[0].replace(key, "[SECRET]").replace(token, "[SECRET]"), *texts[1:]]))


def test_passwords_of_any_length_and_characters(spark):
    # Made-up passwords: none of them was ever in use.
    hidden = {
        'password = "{}"': "Tr0ub4dor3x",
        "é db_passwd: {}\n": "p@ss!w0rd#7",
        "PWD={}": "s3cr!t",
        '{{"user": "ann", "password": "{}"}}': "Gr33n!käse@42",
        "https://host.example/login?password={}&page=2": "hunter2x",
        "password: str = '{}'": "N0t&so(long)9",
    }
    plain = ["password = getpass()", "password: str", "token = self.token", "Password: required", 'password = "${DB_PASSWORD}"', "password", "="]
    texts = [k.format(v) for k, v in hidden.items()] + plain
    model = secret_scan.train_secret_model()
    found = secret_scan.find_secrets(_docs(spark, texts), model).collect()
    assert {r["doc_id"]: texts[r["doc_id"]][r["start"] : r["end"]] for r in found} == dict(enumerate(hidden.values()))
    assert len(found) == len(hidden) and {r["opening"] for r in found} == {""}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(_docs(spark, texts), model).collect()}
    assert masked == dict(enumerate([k.format("[SECRET]") for k in hidden] + plain))


def test_secret_model_on_findings_it_has_not_seen():
    findings = secret_scan.labelled_findings(600, seed=77)
    chances = secret_scan.train_secret_model().probabilities([f[:4] for f in findings])
    assert ((chances >= 0.5) == np.array([f[4] for f in findings])).mean() > 0.95
