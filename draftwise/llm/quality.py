"""A quality classifier learned without labels.

Simple heuristics vote whether a text is sound, poor or neither. How often each
is right follows from how they agree over all documents, by expectation
maximisation (Dawid and Skene's model). The resulting probabilities then train
a linear scorer on hashed word shapes, which also judges texts on which the
heuristics abstain or disagree.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.linear import fit_softmax, softmax
from draftwise.llm.samples import sample_rows, text_window
from draftwise.llm.text import word_runs
from draftwise.sources.tables import table_path

FEATURES = 4096
# A word's shape: small letters a (all bytes beyond ASCII too), capitals A, digits 0, signs themselves; runs count once.
SHAPE = bytes(97 if chr(b).islower() or b > 127 else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b for b in range(256))
RUN = re.compile(rb"([aA0])\1+")


STRETCH = 1000


class Traits(NamedTuple):
    """What the heuristics and the scorer know of a text."""

    words: int
    different: int  # within each stretch of ``STRETCH`` words, so that long texts count like short ones
    repeats: int  # words equal to the one before
    pairs: int  # different pairs of neighbouring words
    commonest: int  # how often the commonest word occurs
    shapes: Counter


def traits(text: str | None) -> Traits:
    """Counts over the whole text; null counts as empty."""
    seen, pairs, shapes, repeats, different = Counter(), set(), Counter(), 0, 0
    for words in word_runs((text or "").encode("utf-8", "surrogatepass")):
        shapes.update(RUN.sub(rb"\1", b" ".join(words).translate(SHAPE)).split())
        seen.update(words)
        pairs.update(zip(words, words[1:]))
        repeats += sum(map(eq, words, words[1:]))
        different += sum(len(set(words[start:start + STRETCH])) for start in range(0, len(words), STRETCH))
    return Traits(seen.total(), different, repeats, len(pairs), max(seen.values(), default=0), shapes)


def _share(found: Traits, kind) -> float:
    return sum(n for shape, n in found.shapes.items() if kind(shape)) / max(1, found.words)


def votes(found: Traits) -> str:
    """One sign per heuristic: ``+`` sound, ``-`` poor, ``0`` no opinion, as for all texts of under ten words."""
    measures = (  # value, sound up to, poor from
        (_share(found, lambda s: b"a" not in s and b"A" not in s), 0.03, 0.15),            # no letters
        (_share(found, lambda s: s.count(b"A") and b"a" not in s), 0.1, 0.4),  # capitals only
        (_share(found, lambda s: len(s.strip(b"aA0")) > 1 and not s.strip(b"aA0").isalnum()), 0.05, 0.3),  # several signs
        (sum(n * len(s.translate(None, b"aA0")) for s, n in found.shapes.items()) / max(1, found.words), 0.3, 0.4),  # signs a word
        (_share(found, lambda s: s.translate(None, b"aA0.,;:!?()'\"-") != b""), 0.03, 0.15),  # signs that prose lacks
        (found.repeats / max(1, found.words), 0.02, 0.15),                                 # said twice
        (1 - found.different / max(1, found.words) if found.words >= 20 else 0.75, 0.7, 0.85),  # few different words
        (1 - found.pairs / max(1, found.words), 0.4, 0.6),                                 # few different pairs
        (found.commonest / max(1, found.words) if found.words >= 50 else 0.2, 0.15, 0.25),  # one word all over
        (1 - _share(found, lambda s: s[-1:] in b".,;:?" and s[:-1].isalpha()), 0.97, 0.995),  # no sentences
    )
    return "".join("0" if found.words < 10 else "+" if value <= sound else "-" if value >= poor else "0" for value, sound, poor in measures)


def agreement(patterns: list[str], counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a text with each vote pattern is sound, from how often each pattern occurs."""
    sound, poor = (np.array([[sign == kind for sign in pattern] for pattern in patterns], float) for kind in "+-")
    belief = np.where(poor.sum(1) >= 2, 0.1, 0.9)  # at first, two poor votes decide
    for _ in range(rounds):
        good, bad = counts * belief, counts * (1 - belief)
        # Share of sound votes among sound texts, and of poor votes among poor ones.
        right = (good @ sound + 9) / (good @ (sound + poor) + 10)
        caught = (bad @ poor + 9) / (bad @ (sound + poor) + 10)
        odds = (np.log(good.sum() + 1) - np.log(bad.sum() + 1)
                + sound @ (np.log(right) - np.log1p(-caught)) + poor @ (np.log1p(-right) - np.log(caught)))
        belief = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return belief


def hashed(found: Traits) -> np.ndarray:
    """Shares of the hashed word shapes, with a constant, the repeats and the variety of words at the end."""
    row = np.zeros(FEATURES + 3)
    for shape, count in found.shapes.items():
        row[zlib.crc32(shape) % FEATURES] += count / found.words
    row[-3:] = 1, 3 * found.repeats / max(1, found.words), found.different / max(1, found.words)
    return row


def quality(text: Column, weights: np.ndarray) -> Column:
    """Probability, 0 to 1, that a text is sound."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = np.array([hashed(traits(text)) @ weights for text in texts])
        return pd.Series(1 / (1 + np.exp(-values.clip(-500, 500))), dtype=float)
    return score(text)


def train_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = 4_000, longest: int = 50_000) -> np.ndarray:
    """The scorer's weights. All documents vote; at most ``texts`` of them train the scorer, each with up to ``longest`` characters.

    These are chosen by a hash of the id. Without documents all weights are 0, so every text scores 0.5.
    """
    @F.pandas_udf("string")
    def voted(column: pd.Series) -> pd.Series:
        return pd.Series([votes(traits(text)) for text in column], dtype=object)
    # At most three to the power of the number of heuristics, however many documents there are.
    patterns = docs.select(voted(text_col).alias("votes")).groupBy("votes").count().toPandas()
    if patterns.empty:
        return np.zeros(FEATURES + 3)
    belief = dict(zip(patterns["votes"], agreement(list(patterns["votes"]), patterns["count"].to_numpy())))
    short = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), text_window(F.col(text_col), F.col(id_col), longest).alias("text"))
    found = [traits(text) for text in sample_rows(short, "id", texts, among=docs.select(F.col(id_col).alias("id")))["text"]]
    # Part of a long text may vote as no whole text does; it then counts as undecided.
    sound = np.array([belief.get(votes(f), 0.5) for f in found])
    if not found:
        return np.zeros(FEATURES + 3)
    rows = np.array([hashed(f) for f in found])
    used = rows.any(axis=0)
    weights = np.zeros(FEATURES + 3)
    fitted = fit_softmax(rows[:, used], np.stack([1 - sound, sound], axis=1), penalty=1e-5, steps=1000)
    weights[used] = fitted[:, 1] - fitted[:, 0]
    return weights


def document_quality(spark: SparkSession, data_dir: str, limit: float = 0.3) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (docs.select("doc_id", quality(F.col("text"), train_quality(docs)).alias("score"))
            .withColumn("keep", F.col("score") >= limit))
