"""Licence statements in texts, by a trained paragraph classifier.

A multinomial logistic regression over word n-grams tells licence families from one
another and from ordinary text. Its probabilities are calibrated on held-out
paragraphs; a paragraph with licence wording but no probable family is ``unknown``.
So that licences without a template end there too, the model also learns notices
whose licence name was replaced by other words. A found family is confirmed by
comparing the paragraph with the family's templates.

A paragraph is a line, or several lines that a notice was wrapped over: a break inside
a notice has words on both sides that follow one another in a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import documents
from hirelake.plans.jobs import job

BACKGROUND_DOCUMENTS = 400    # documents whose paragraphs show the model ordinary text
BACKGROUND_PARAGRAPHS = 5000  # and how many of their paragraphs at most
BACKGROUND_WORDS = 200        # words of each that the model is shown
MAX_N = 3
MIN_PROBABILITY = 0.6
MIN_OVERLAP = 0.5
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")

# Wording of common licences, by SPDX-like family: short notices and opening sentences.
TEMPLATES = {
    "MIT": [
        "MIT License", "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."],
    "Apache-2.0": [
        "Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"],
    "GPL": [
        "GNU General Public License v3", "SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
        "version.",
        "Distributed under the terms of the GPL, version 2.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "gnu.org/licenses"],
    "LGPL": [
        "GNU Lesser General Public License v2.1", "SPDX-License-Identifier: LGPL-2.1-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL": [
        "GNU Affero General Public License v3", "SPDX-License-Identifier: AGPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or any "
        "later version.",
        "Licensed under the GNU Affero General Public License, version 3."],
    "BSD": [
        "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the 3-Clause BSD License."],
    "MPL-2.0": [
        "Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Eclipse Public License - v 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released into the public domain under CC0 1.0."],
}
# Legal wording that names no licence family.
OTHER_NOTICES = [
    "All rights reserved.", "Copyright 2020 the authors. All rights reserved.",
    "Licensed under the terms of a separate written agreement.", "This file is licensed to you under a commercial license.",
    "See the license file for the terms of use.", "No part of this work may be copied without permission.",
    "Licensed under the company's own source license, version 1."]
FAMILIES = ["none", "unknown", *TEMPLATES]
# Words that name a licence or its publisher.
NAMES = frozenset("affero agpl apache attribution bsd by cc cc0 commons creative eclipse epl gnu gpl lesser lgpl mit "
                  "mozilla mpl nc noncommercial sa sharealike".split())


def words_of(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def n_grams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + n]) for n in range(1, MAX_N + 1) for i in range(len(words) - n + 1)}


TEMPLATE_GRAMS = {family: [n_grams(words_of(t)) for t in texts] for family, texts in TEMPLATES.items()}
LEGAL = frozenset().union(*map(n_grams, map(words_of, OTHER_NOTICES)), *sum(TEMPLATE_GRAMS.values(), []))


def legal_grams(words: list[str]) -> set[str]:
    """The n-grams of licence wording among the words; most words begin none."""
    return {gram for i, word in enumerate(words) if word in LEGAL
            for gram in (" ".join(words[i:i + n]) for n in range(1, min(MAX_N, len(words) - i) + 1)) if gram in LEGAL}


def paragraphs(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """First line, number of lines and words of each paragraph: a line with those after
    it that go on with the wording of a notice."""
    first, count, words = 0, 0, []
    for at, line in enumerate(text.split("\n")):
        more = words_of(line)
        across = words[1 - MAX_N:] + more[:MAX_N - 1]
        joints = [" ".join(across[i:i + MAX_N]) for i in range(len(across) - MAX_N + 1)]
        if words and more and joints and LEGAL.issuperset(joints):
            count, words = at - first + 1, words + more
            continue
        if words:
            yield first, count, words
        first, count, words = at, 1, more
    if words:
        yield first, count, words


@dataclass
class LicenseModel:
    """A row of weights for each n-gram, with one column a family, and the families' bias."""

    index: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, grams: set[str]) -> np.ndarray:
        """``grams`` are n-grams of licence wording."""
        score = self.bias + self.weights[[self.index[g] for g in grams]].sum(axis=0)
        return softmax(score[None] / self.temperature)[0]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def variants(paragraph: str, n: int, rng: np.random.Generator, fillers: np.ndarray) -> Iterator[list[str]]:
    """The paragraph itself, and copies with words lost, changed or put around it."""
    words = words_of(paragraph)
    yield words
    for _ in range(n - 1):
        copy = [w for w in words if rng.random() > 0.05]
        if len(fillers) and rng.random() < 0.5:
            around = rng.choice(fillers, rng.integers(1, 12)).tolist()
            copy = copy + around if rng.random() < 0.5 else around + copy
        yield copy


def fit_licenses(background: list[str], copies: int = 24, steps: int = 400, seed: int = 5) -> LicenseModel:
    """Fit on variants of the templates and on ordinary paragraphs; a fifth is held
    out to choose the temperature that gives its labels the best likelihood. Notices of
    named licences are also shown under made-up names, as ``unknown`` ones."""
    rng = np.random.default_rng(seed)
    ordinary = [w for w in map(words_of, background) if w]
    fillers = np.array(sorted({w for words in ordinary for w in words})[:5000], object)
    samples = [(0, words) for words in ordinary]
    for label, texts in enumerate([OTHER_NOTICES, *TEMPLATES.values()], start=1):
        samples += [(label, v) for t in texts for v in variants(t, copies, rng, fillers)]
        for t in texts if len(fillers) else []:
            if label > 1 and not NAMES.isdisjoint(words_of(t)):
                samples += [(1, [str(rng.choice(fillers)) if w in NAMES else w for w in v])
                            for v in variants(t, copies // 4, rng, fillers)]
    # The features are all n-grams of licence wording, whatever words ordinary text has.
    index = {g: i for i, g in enumerate(sorted(LEGAL))}
    grams = [sorted(legal_grams(words)) for _, words in samples]
    y = np.array([label for label, _ in samples])
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    column = np.array([index[g] for gs in grams for g in gs], dtype=int)
    rows, row_starts = np.unique(row, return_index=True)
    by_column = np.argsort(column, kind="stable")
    columns, column_starts = np.unique(column[by_column], return_index=True)
    held_out = rng.random(len(y)) < 0.2
    # Half of the weight is on ordinary text, which most paragraphs are.
    families = np.where(y == 0, 1, len(FAMILIES) - 1)
    share = np.where(held_out, 0, 0.5 / np.bincount(y, minlength=len(FAMILIES))[y] / families)
    w, bias = np.zeros((len(index), len(FAMILIES))), np.zeros(len(FAMILIES))

    def scores() -> np.ndarray:
        out = np.zeros((len(y), len(FAMILIES)))
        out[rows] = np.add.reduceat(w[column], row_starts)
        return out + bias

    for _ in range(steps):
        error = (softmax(scores()) - np.eye(len(FAMILIES))[y]) * share[:, None]
        gradient = np.zeros_like(w)
        gradient[columns] = np.add.reduceat(error[row[by_column]], column_starts)
        w -= 2.0 * (gradient + 1e-5 * w)
        bias -= 2.0 * error.sum(axis=0)
    final, own = scores(), np.flatnonzero(held_out)
    loss = {t: -np.log(softmax(final[own] / t)[np.arange(len(own)), y[own]] + 1e-12).sum()
            for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    return LicenseModel(index, w, bias, min(loss, key=loss.get))


def overlap(grams: set[str], family: str) -> float:
    """The largest share of a template's n-grams that the paragraph has."""
    return max((len(t & grams) / len(t) for t in TEMPLATE_GRAMS.get(family, [])), default=0.0)


FOUND = "paragraph int, license string, probability double, overlap double, confirmed boolean, n_lines int"


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row for each paragraph of a text with licence wording: ``doc_id``,
    ``paragraph`` (its first line, from 0), ``license`` (a family or ``unknown``), its
    calibrated ``probability``, ``overlap`` with the family's nearest template,
    ``confirmed`` (an overlap of at least half), and ``n_lines``.

    Whole texts are read. Null and empty texts have no paragraphs; repeated rows are
    reported as often as they occur; a null doc_id is kept. Other columns aren't read.
    """
    @F.pandas_udf(f"array<struct<{', '.join(c.replace(' ', ':', 1) for c in FOUND.split(', '))}>>")
    def scan(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[dict]:
            found = []
            for first, n_lines, words in paragraphs(text):
                grams = legal_grams(words)
                if not grams:
                    continue
                chance = model.probabilities(grams)
                best = int(np.argmax(chance))
                if best == 0:
                    continue
                family = FAMILIES[best] if chance[best] >= MIN_PROBABILITY else "unknown"
                share = overlap(grams, family)
                found.append({"paragraph": first, "license": family, "probability": float(chance[best]),
                              "overlap": share, "confirmed": share >= MIN_OVERLAP,
                              "n_lines": n_lines})
            return found
        return texts.map(of)

    rows = docs.select("doc_id", F.explode(scan(F.coalesce("text", F.lit("")))).alias("found"))
    return rows.select("doc_id", "found.*")


def train_on(docs: DataFrame, n_documents: int = BACKGROUND_DOCUMENTS,
             n_paragraphs: int = BACKGROUND_PARAGRAPHS) -> LicenseModel:
    """Fit with up to ``n_paragraphs`` ordinary paragraphs, from ``n_documents`` documents,
    both picked by hash, and up to 200 words of each; paragraphs that share three words
    in a row with a template are left out. The scan itself reads everything."""
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents)
    lines = (docs.join(F.broadcast(ids), "doc_id", "left_semi")
             .select(F.explode(F.split("text", "\n")).alias("line")).distinct()
             .orderBy(F.xxhash64("line"), "line").limit(n_paragraphs)
             .select(F.substring_index("line", " ", BACKGROUND_WORDS).alias("line")))
    ordinary = [r["line"] for r in lines.collect()]
    return fit_licenses([p for p in ordinary if not any(g.count(" ") == 2 for g in legal_grams(words_of(p)))])


@job
def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return find_licenses(docs, train_on(docs))
