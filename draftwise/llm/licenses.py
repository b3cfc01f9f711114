"""Licence notices in texts, by a paragraph classifier trained on templates.

A logistic regression over word pairs and triples tells the licence families
apart, with "no licence" as a class of its own. It learns from the templates
below, in varied surroundings and with words left out, and from paragraphs of
the corpus. The least probability at which a family is believed is set on
held-out paragraphs, and a prediction counts only if the paragraph also shares
most of its word pairs with a template of that family.

A paragraph can name several licences. Once a family is found, its words are
taken out and what remains is judged again.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.linear import fit_softmax
from draftwise.llm.samples import sample_rows, text_window
from draftwise.sources.tables import table_path

# Common notices and telling clauses of each family, one to a line.
TEMPLATES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS
SPDX-License-Identifier: Apache-2.0""",
    "MIT": """Released under the MIT License.
This project is licensed under the terms of the MIT license.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
SPDX-License-Identifier: MIT""",
    "BSD": """Licensed under the BSD License.
This software is released under the 3-clause BSD license.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
SPDX-License-Identifier: BSD-3-Clause""",
    "GPL": """This work is licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
You should have received a copy of the GNU General Public License along with this program.
Released under the GPL.
SPDX-License-Identifier: GPL-3.0-or-later""",
    "LGPL": """This library is licensed under the GNU Lesser General Public License, version 2.1.
under the terms of the GNU Lesser General Public License as published by the Free Software Foundation
SPDX-License-Identifier: LGPL-2.1-or-later""",
    "AGPL": """This program is licensed under the GNU Affero General Public License, version 3.
under the terms of the GNU Affero General Public License as published by the Free Software Foundation
Licensed under the AGPL.
SPDX-License-Identifier: AGPL-3.0-or-later""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
Licensed under the Mozilla Public License, version 2.0.
SPDX-License-Identifier: MPL-2.0""",
    "CC-BY": """This work is licensed under a Creative Commons Attribution 4.0 International License.
Licensed under CC BY 4.0.
Text is available under the Creative Commons Attribution License.""",
    "CC-BY-SA": """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.
Licensed under CC BY-SA 4.0.
Text is available under the Creative Commons Attribution-ShareAlike License.""",
    "CC-BY-NC": """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
Licensed under CC BY-NC 4.0.
Licensed under CC BY-NC-SA 4.0.""",
    "CC0": """To the extent possible under law, the author has waived all copyright and related rights to this work.
CC0 1.0 Universal.
This is free and unencumbered software released into the public domain.""",
}
# Sentences that speak of such things without licensing the text.
OTHERS = """She renewed her driving license under the new rules. Permission was granted to any person who asked for it.
The license was revoked in version two of the plan. The software is distributed to all schools. Copyright law differs by country.
The public library opened at nine. Conditions are met by most applicants. He works for the free press foundation in the city.""".replace("\n", " ").split(". ")

FAMILIES = list(TEMPLATES)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def grams(text: str) -> set[str]:
    """The pairs and triples of neighbouring words, in small letters."""
    words = WORD.findall(text.lower())
    return {" ".join(pair) for pair in zip(words, words[1:])} | {" ".join(triple) for triple in zip(words, words[1:], words[2:])}


def paragraphs(text: str | None) -> Iterator[tuple[int, str]]:
    """Start and content of every line of at least two words."""
    for line in re.finditer(r"[^\n]*\S[^\S\n]+\S[^\n]*", text or ""):
        yield line.start(), line[0]


def belief(scores: np.ndarray) -> np.ndarray:
    """How much likelier than "no licence" each family is, 0 to 1, whatever the other families are."""
    return 1 / (1 + np.exp(np.clip(scores[:, -1:] - scores[:, :-1], -500, 500)))


class LicenseModel(NamedTuple):
    """Features by word pair or triple, weights by feature (the last is constant) and class, and the least probability."""

    features: dict[str, int]
    weights: np.ndarray
    least: float


TEMPLATE_GRAMS = {family: [grams(line) for line in lines.split("\n")] for family, lines in TEMPLATES.items()}
FAMILY_GRAMS = {family: set().union(*known) for family, known in TEMPLATE_GRAMS.items()}
# What no other family says, such as the licence's name.
OWN_GRAMS = {family: known.difference(*(other for name, other in FAMILY_GRAMS.items() if name != family)) for family, known in FAMILY_GRAMS.items()}


def resembles(own: set[str], family: str) -> bool:
    """Whether a paragraph has words that only this family has, and is much like one of its templates.

    It shares half of the shorter side's word pairs and triples with it, and three unless it has fewer.
    """
    return not own.isdisjoint(OWN_GRAMS[family]) and any(len(own & known) >= max(min(3, len(known)), min(len(own), len(known)) / 2) for known in TEMPLATE_GRAMS[family])


def _rows(model_features: dict[str, int], found: list[set[str]]) -> np.ndarray:
    rows = np.zeros((len(found), len(model_features) + 1))
    rows[:, -1] = 1
    for row, own in zip(rows, found):
        row[[model_features[gram] for gram in own if gram in model_features]] = 1
    return rows


def train_licenses(ordinary: list[str], seed: int = 7) -> LicenseModel:
    """A model from the templates and from paragraphs of the corpus, of which those that resemble a template are left out."""
    pick = random.Random(seed)
    features = {gram: i for i, gram in enumerate(sorted(set().union(*(g for known in TEMPLATE_GRAMS.values() for g in known))))}
    plain = [own for own in map(grams, [*ordinary, *OTHERS * 20]) if not any(resembles(own, family) for family in FAMILIES)]
    examples = [(own, len(FAMILIES)) for own in plain]
    around = " ".join(ordinary[:500]).split() or OTHERS[0].split()
    for label, lines in enumerate(TEMPLATES.values()):
        for line in lines.split("\n"):
            for _ in range(40):
                kept = [word for word in line.split() if pick.random() > 0.07]
                examples.append((grams(" ".join([*pick.choices(around, k=pick.randrange(8)), *kept, *pick.choices(around, k=pick.randrange(8))])), label))
    pick.shuffle(examples)
    rows, labels = _rows(features, [own for own, _ in examples]), np.array([label for _, label in examples])
    half = len(rows) // 2
    weights = fit_softmax(rows[:half], np.eye(len(FAMILIES) + 1)[labels[:half]], penalty=1e-5, steps=2000)
    held_out = belief(rows[half:] @ weights).max(axis=1)[labels[half:] == len(FAMILIES)]
    return LicenseModel(features, weights, max(0.5, np.quantile(held_out, 0.999) if len(held_out) else 0.5))


def families(paragraph: set[str], model: LicenseModel) -> list[tuple[str, float]]:
    """Every family that a paragraph, given by its word pairs and triples, is a notice of, the likeliest first."""
    found = []
    # Few paragraphs resemble any template, so only these are scored.
    while alike := [i for i, family in enumerate(FAMILIES) if resembles(paragraph, family)]:
        chance = belief(_rows(model.features, [paragraph]) @ model.weights)[0]
        best = max(alike, key=lambda i: chance[i])
        if chance[best] < model.least:
            break
        found.append((FAMILIES[best], float(chance[best])))
        paragraph = paragraph - FAMILY_GRAMS[FAMILIES[best]]
    return found


def find_licenses(text: str | None, model: LicenseModel) -> list[tuple[int, int, str, float]]:
    """``(start, end, family, probability)`` of each licence that a line names; null and empty texts have none.

    A notice may be wrapped, so a line that is none by itself is also read together with the next.
    """
    found, before = [], None
    for start, line in paragraphs(text):
        own = grams(line)
        if not own & model.features.keys():
            before = None
            continue
        named = families(own, model)
        if not named and before:
            start, line = before[0], text[before[0]:start + len(line)]
            named = families(grams(line), model)
        found += [(start, start + len(line), *notice) for notice in named]
        before = None if named else (start, line)
    return found


def license_notices(text: Column, model: LicenseModel) -> Column:
    """``find_licenses`` of a text column as an array of structs."""
    @F.pandas_udf("array<struct<start: long, end: long, family: string, probability: double>>")
    def notices(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "family", "probability")
        return pd.Series([[dict(zip(names, notice)) for notice in find_licenses(text, model)] for text in texts], dtype=object)
    return notices(text)


def corpus_paragraphs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", texts: int = 1_000, longest: int = 20_000,
                      most: int = 5_000) -> list[str]:
    """At most ``most`` paragraphs from all over ``texts`` documents, chosen at random, with up to ``longest`` characters of each."""
    short = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), text_window(F.col(text_col), F.col(id_col), longest).alias("text"))
    chosen = sample_rows(short, "id", texts, among=docs.select(F.col(id_col).alias("id")))["text"]
    lines = [line for text in chosen for _, line in paragraphs(text)]
    return random.Random(7).sample(lines, min(most, len(lines)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licence families and where their notices stand."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train_licenses(corpus_paragraphs(docs))
    return (docs.select("doc_id", license_notices(F.col("text"), model).alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices"))
