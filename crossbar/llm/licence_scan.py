"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over word pairs and triples reads the whole paragraph and names its licence family, or
"unknown". Its features are those of known notices, so a paragraph without any of them costs next to nothing. The
probabilities are calibrated on paragraphs it wasn't trained on. The family it names counts if the paragraph also
matches one of that family's notices word for word to a good part; then the classifier is asked for the next one. Line breaks and comment marks are no
words, so a wrapped notice reads like one on a single line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossbar.llm.hashed_text import Words, ngrams, words

#: Usual notices of licence families, as files and pages carry them.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is available under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        "Licensed under the GPLv3 license.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "AGPL-3.0": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Mozilla Public License Version 2.0",
    ),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC license.",
        "SPDX-License-Identifier: ISC",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ),
    "CC0": ("Dedicated to the public domain under CC0 1.0 Universal.",),
}
#: Sentences near the subject that name no known licence.
OTHER_SENTENCES = (
    "All rights reserved. No part of this work may be reproduced without permission.",
    "You need a driving licence to use this service.",
    "Licensed under the terms of our own agreement, version 4.",
    "This work is licensed to the reader only.",
    "The general public was asked about the version of the work.",
    "Use of this source is free of charge for any person.",
    "See the license file for the terms and conditions.",
    "Released in version 3 of the software.",
)
UNKNOWN = "unknown"


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of word pairs and triples: the run's first row, hashes and rows within the run."""
    for found in words(texts, lower=True, marks_split=True):
        both = [ngrams(found, size) for size in (2, 3)]
        yield found.first, np.concatenate([v for v, _ in both]), np.concatenate([o for _, o in both])


@dataclass
class LicenceModel:
    """``weights`` has a row per feature in ``terms`` and a column per family, "unknown" last."""

    families: list[str]
    terms: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    notices: list[tuple[int, np.ndarray]]

    def matrix(self, texts: pa.Array) -> np.ndarray:
        x = np.zeros((len(texts), len(self.terms)))
        for first, values, owner in _features(texts):
            at = np.searchsorted(self.terms, values).clip(max=len(self.terms) - 1)
            real = self.terms[at] == values
            x[first + owner[real], at[real]] = 1
        return x

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.weights + self.bias) / self.temperature


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def labelled_paragraphs(n: int = 3000, seed: int = 3) -> tuple[list[str], list[int]]:
    """Paragraphs to train from: notices with words missing, and text that is no known notice.

    Around them stand other words and, as in any long paragraph, some word pairs that notices have too.
    """
    random = np.random.default_rng(seed)
    families = list(NOTICES)
    spoken = [x.split() for x in (*OTHER_SENTENCES, *(x for f in families for x in NOTICES[f] if "SPDX" not in x))]

    def surroundings() -> str:
        found = []
        for size in random.integers(1, 9, random.integers(0, 9)):
            sentence = spoken[random.integers(len(spoken))]
            begin = int(random.integers(0, len(sentence) - 1))
            found += ["w" * int(size), *(sentence[begin : begin + 2] if random.random() < 0.4 else [])]
        return " ".join([*found, "w"])

    long = [x for f in families for x in NOTICES[f] if len(x.split()) >= 8]  # a quarter of these names no licence
    texts, labels = [], []
    for i in range(n):
        label = i % (len(families) + 4)
        if label < len(families):
            found = str(random.choice(NOTICES[families[label]])).split()
            kept = [w for w in found if random.random() > 0.04]
        else:
            label = len(families)
            found = str(random.choice(OTHER_SENTENCES if i % 2 else long)).split()
            size = len(found) if i % 2 else max(2, len(found) // 4)
            begin = int(random.integers(0, len(found) - size + 1))
            kept = found[begin : begin + size]
        texts.append(" ".join([surroundings(), *kept, surroundings()]))
        labels.append(label)
    return texts, labels


def train_licence_model(paragraphs: tuple[list[str], list[int]] | None = None, steps: int = 200) -> LicenceModel:
    """Train on labelled paragraphs; every fifth is kept back to calibrate the probabilities."""
    texts, labels = labelled_paragraphs() if paragraphs is None else paragraphs
    families = [*NOTICES, UNKNOWN]
    known = [(i, text) for i, name in enumerate(NOTICES) for text in NOTICES[name]]
    notices = []
    for i, text in known:
        notices.append((i, np.unique(np.concatenate([v for _, v, _ in _features(pa.array([text]))]))))
    terms = np.unique(np.concatenate([n for _, n in notices]))
    model = LicenceModel(families, terms, np.zeros((len(terms), len(families))), np.zeros(len(families)), 1.0, notices)
    x, y = model.matrix(pa.array(texts, pa.string())), np.eye(len(families))[labels]
    apart = np.arange(len(x)) % 5 == 0
    for _ in range(steps):
        wrong = _softmax(model.logits(x[~apart])) - y[~apart]
        model.weights -= 4 * (x[~apart].T @ wrong / len(wrong) + 1e-4 * model.weights)
        model.bias -= 4 * wrong.mean(axis=0)
    choices = np.linspace(0.5, 4, 36)
    z = model.logits(x[apart])
    model.temperature = float(choices[np.argmin([-np.log((_softmax(z / t) * y[apart]).sum(axis=1) + 1e-12).mean() for t in choices])])
    return model


class _Matcher:
    """Finds the families whose notices stand in lines or paragraphs."""

    def __init__(self, model: LicenceModel, threshold: float, overlap: float) -> None:
        self.model, self.threshold, self.overlap = model, threshold, overlap
        self.slots = np.zeros(1 << 20, dtype=bool)
        self.slots[(model.terms % np.uint64(1 << 20)).astype(np.int64)] = True
        self.notices = np.array([np.isin(model.terms, terms) for _, terms in model.notices])
        self.sizes = self.notices.sum(axis=1)
        self.owners = [family for family, _ in model.notices]
        self.by_family = {f: self.notices[np.array(self.owners) == f].any(axis=0) for f in self.owners}
        holders = sum(x.astype(int) for x in self.by_family.values())
        self.only = {f: x & (holders == 1) for f, x in self.by_family.items()}

    def parts(self, found: Words, begins: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float, float]]]]:
        """The parts of ``found``, which begin at the words ``begins``, that hold notices, and their families."""
        parts = replace(found, offsets=np.append(begins, len(found.hashes)))
        both = [ngrams(parts, size) for size in (2, 3)]
        values, owner = np.concatenate([v for v, _ in both]), np.concatenate([o for _, o in both])
        maybe = np.flatnonzero(self.slots[(values % np.uint64(1 << 20)).astype(np.int64)])
        at = np.searchsorted(self.model.terms, values[maybe]).clip(max=len(self.model.terms) - 1)
        real = self.model.terms[at] == values[maybe]
        numbers, row = np.unique(owner[maybe][real], return_inverse=True)
        there = np.zeros((len(numbers), len(self.model.terms)), dtype=np.float32)
        there[row, at[real]] = 1
        shares = there @ self.notices.T.astype(np.float32) / self.sizes
        for k in np.flatnonzero((shares >= self.overlap).any(axis=1)):
            families = self._families(there[k] > 0, shares[k])
            if families:
                yield int(numbers[k]), families

    def _families(self, there: np.ndarray, shares: np.ndarray) -> list[tuple[int, int, float, float]]:
        """The families that the classifier names and a notice confirms: family, notice, probability and overlap.

        After each answer the classifier is asked again, without that family and the words that only its notices have.
        Notices of different families share much of their wording. Beside a confirmed family, another one
        counts only if the words that the confirmed one's notices lack are there too.
        """
        kept: list[tuple[int, int, float, float]] = []
        left, asked = there.copy(), np.zeros(len(self.model.families), dtype=bool)
        while not asked[:-1].all():
            logits = self.model.logits(left[None].astype(float))
            chances = _softmax(np.where(asked, -np.inf, logits))[0]
            family = int(np.argmax(chances))
            if self.model.families[family] == UNKNOWN or chances[family] < self.threshold:
                break
            asked[family] = True
            matching = np.flatnonzero((np.array(self.owners) == family) & (shares >= self.overlap))
            for notice in matching[np.lexsort((-self.sizes[matching], -shares[matching]))]:
                own = [self.notices[notice] & ~self.by_family[other] for other, *_ in kept]
                if all(there[x].sum() >= max(1, self.overlap * x.sum()) for x in own):
                    kept.append((family, int(notice), float(chances[family]), float(shares[notice])))
                    left &= ~self.only[family]
                    break
        return kept

    def notices_in(self, found: Words) -> Iterator[tuple[int, int, int, float, float]]:
        """Document, line, family, probability and overlap of every notice."""
        document = found.documents()
        breaks = np.flatnonzero(found.data == 10)
        line = np.searchsorted(breaks, found.starts)
        next_document = np.diff(document, prepend=-1) > 0
        begins = np.flatnonzero(next_document | (np.diff(line, prepend=-2) > 1))
        ends = np.append(begins[1:], len(line))
        for number, families in self.parts(found, begins):
            begin, end = int(begins[number]), int(ends[number])
            inside = replace(found, hashes=found.hashes[begin:end])
            new_lines = np.flatnonzero(np.diff(line[begin:end], prepend=-1) > 0)
            single = [(int(new_lines[k]), f) for k, here in self.parts(inside, new_lines) for f in here]
            above = int(np.searchsorted(breaks, found.bounds[document[begin]]))
            for family, notice, chance, share in families:
                alone = [(at, c, s) for at, (f, _, c, s) in single if f == family]
                for at, c, s in alone or [(self._first_word(inside, notice), chance, share)]:
                    yield int(document[begin]), int(line[begin + at]) - above, family, c, s

    def _first_word(self, paragraph: Words, notice: int) -> int:
        """Where a notice that runs over several lines begins: the stretch of its length with most of its word pairs."""
        pairs, _ = ngrams(replace(paragraph, offsets=np.array([0, len(paragraph.hashes)])), 2)
        hits = np.isin(pairs, self.model.notices[notice][1])
        sums = np.concatenate([[0], np.cumsum(hits)])
        ends = np.minimum(np.arange(len(hits)) + int(self.sizes[notice]) // 2 + 1, len(hits))
        return int(np.argmax((sums[ends] - sums[:-1]) * hits))


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph`` (number of the notice's first line, from 0), ``family``, ``probability``, ``overlap``.

    Paragraphs end at lines without words; their lines are read as one text. Every family counts that the
    classifier names with a probability of at least ``threshold`` and of one of whose notices at least ``overlap`` of the word pairs and triples occur there.
    A family has a row for each single line that holds its notice, or else one for the paragraph. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        matcher = _Matcher(known, threshold, overlap)
        for batch in batches:
            ids = batch.column(0)
            found = [
                (ids[part.first + doc].as_py(), line, known.families[family], chance, match)
                for part in words(batch.column(1), lower=True, marks_split=True)
                for doc, line, family, chance, match in matcher.notices_in(part)
            ]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64())
            names = ["doc_id", "paragraph", "family", "probability", "overlap"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return rows.mapInArrow(run, "doc_id long, paragraph long, family string, probability double, overlap double")
