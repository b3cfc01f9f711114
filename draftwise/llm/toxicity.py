"""Toxicity by compression distance: toxic text compresses better with a dictionary of toxic text.

Two zstandard dictionaries are trained: one on ordinary text, the other on
toxic text, reduced to the words that are significantly more common there, since
what both kinds share tells nothing. Each window of a text is compressed with
the ordinary dictionary alone and with both. What the toxic one saves, in bytes, is the evidence; a logistic calibration on other labelled
texts turns a text's largest and mean savings into a probability.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.linear import fit_softmax, softmax
from draftwise.llm.samples import sample_rows, text_window
from draftwise.llm.text import word_runs
from draftwise.sources.tables import table_path

WINDOW_WORDS = 20
# Zstandard stores a short window as it is unless compression gains some bytes; blanks in front always gain them.
PADDING = b" " * 64
# Matches from four bytes on, found by a thorough search: windows are short, and single words must count.
SEARCH = {"search_log": 4, "min_match": 4, "target_length": 16,
          "strategy": zstandard.STRATEGY_LAZY2, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}


class ToxicityModel(NamedTuple):
    """Dictionary contents, and the calibration's weights for a constant and each value of ``evidence``."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


@functools.lru_cache(maxsize=4)
def _compressors(ordinary: bytes, toxic: bytes) -> list[zstandard.ZstdCompressor]:
    size = len(ordinary + toxic).bit_length()  # all of a long dictionary must be within reach
    search = SEARCH | {"window_log": max(17, size + 1), "hash_log": max(15, size - 1), "chain_log": max(15, size - 1)}
    return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                     compression_params=zstandard.ZstdCompressionParameters(**search))
            for content in (ordinary, ordinary + toxic)]


def _plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def evidence(text: str | None, ordinary: bytes, toxic: bytes) -> tuple[float, float, float]:
    """Largest saving in a window, mean saving, and the share of windows with three bytes or more; 0 for an empty text."""
    alone, both = _compressors(ordinary, toxic)
    saved = []
    for words in word_runs(_plain(text)):
        for start in range(0, len(words), WINDOW_WORDS):
            window = PADDING + b" ".join(words[start:start + WINDOW_WORDS])
            saved.append(len(alone.compress(window)) - len(both.compress(window)))
    saved = np.array(saved or [0])
    return min(saved.max(), 20) / 4, saved.mean().clip(-2, 5), 4 * (saved >= 3).mean()


def word_counts(texts: Sequence[bytes]) -> tuple[Counter, float, float]:
    """The number of texts with each word, of all texts, and of all words; near copies add only as much as is new in them."""
    seen, counts, total, length = set(), Counter(), 0.0, 0.0
    for text in texts:
        words = text.split()
        triples = set(zip(words, words[1:], words[2:]))
        new = len(triples - seen) / len(triples) if triples else 1.0
        seen |= triples
        total, length = total + new, length + new * len(words)
        for word in set(words):
            counts[word] += new
    return counts, total, length


def excess(inside: float, among: float, outside: float, others: float) -> float:
    """Likelihood ratio statistic of ``inside`` cases among ``among`` against ``outside`` among ``others``; 0 if not more common."""
    if inside * others <= outside * among:
        return 0.0
    share = (inside + outside) / (among + others)
    cells = ((inside, among * share), (outside, others * share), (among - inside, among * (1 - share)), (others - outside, others * (1 - share)))
    return 2 * sum(found * math.log(found / expected) for found, expected in cells if found > 0 and expected > 0)


def telling_words(toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> list[bytes]:
    """All words significantly more common in toxic texts, by text and by word, the most telling last.

    The limit grows with the number of words tested, so chance adds hardly any.
    """
    (inside, texts, words), (outside, other_texts, other_words) = word_counts(toxic), word_counts(ordinary)
    least = 2 * math.log(len(inside.keys() | outside.keys()) + 1)
    gain = {word: min(excess(count, texts, outside[word], other_texts), excess(count, words, outside[word], other_words))
            for word, count in inside.items()}
    return sorted((word for word in gain if gain[word] >= least), key=lambda word: (gain[word], word))


def toxic_dictionary(toxic: Sequence[bytes], telling: Sequence[bytes]) -> bytes:
    """A dictionary trained on the ``telling`` words of toxic texts, as they follow each other there.

    The trainer prefers what is frequent. Words that it leaves out are trained
    again by themselves, so rare insults get in beside a common slogan; what no
    training takes up, such as a word on its own in few texts, is added as it is.
    """
    missing, content = set(telling), b""
    while missing:
        samples = [b" ".join([b"", *words, b""]) for text in toxic if (words := [w for w in text.split() if w in missing])]
        try:
            trained = zstandard.train_dictionary(256 + 18 * len(missing), samples, k=24, d=8).as_bytes()
        except zstandard.ZstdError:  # too few samples to choose from
            break
        taken = {word for word in missing if b" " + word + b" " in trained}
        if not taken:
            break
        missing, content = missing - taken, trained + content
    return b" ".join([b"", *sorted(missing), b""]) + content


def fit_toxicity(toxic: Sequence[str], ordinary: Sequence[str], toxic_share: float) -> ToxicityModel | None:
    """A model from labelled texts: every other text trains the dictionaries, the rest the calibration.

    ``toxic_share`` is the share of toxic texts among all, whatever share they
    have here. None if the texts of either kind are too few to learn from.
    """
    toxic, ordinary = ([_plain(text) for text in dict.fromkeys(texts)] for texts in (toxic, ordinary))
    if min(len(toxic), len(ordinary)) < 8:
        return None
    samples = [text[i:i + 400] for text in ordinary[::2] for i in range(0, len(text), 400)]
    try:
        common = zstandard.train_dictionary(32_768, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
        common = b" ".join(samples)[:32_768]
    contents = common, toxic_dictionary(toxic[::2], telling_words(toxic[::2], ordinary[::2]))
    found = np.array([(1.0, *evidence(text.decode("utf-8", "surrogatepass"), *contents)) for text in [*toxic[1::2], *ordinary[1::2]]])
    labels = np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])])
    weights = fit_softmax(found, np.stack([1 - labels, labels], axis=1), steps=3000)
    weights = weights[:, 1] - weights[:, 0]
    # The sample has its own share of toxic texts; the constant moves to that of all texts.
    weights[0] += math.log(toxic_share / (1 - toxic_share)) - math.log(labels.mean() / (1 - labels.mean()))
    return ToxicityModel(*contents, tuple(weights))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Probability, 0 to 1, that a text is toxic; null counts as empty, and without a model all texts have 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.array([(1.0, *evidence(text, model.ordinary, model.toxic)) for text in texts]).reshape(-1, 4)
        return pd.Series(softmax(np.stack([np.zeros(len(found)), found @ np.array(model.weights)], axis=1))[:, 1])
    return score(text)


def train_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 3_000, longest: int = 20_000) -> ToxicityModel | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Learns from at most ``texts`` texts of each kind, chosen by a hash of the
    id, and from up to ``longest`` characters of each. Null labels and texts are left out.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    if not share or share == 1:
        return None
    usable = docs.where(F.length("text") > 0).select("doc_id", text_window(F.col("text"), F.col("doc_id"), longest).alias("text"))
    chosen = [list(sample_rows(usable, "doc_id", texts, among=known.where(kind))["text"]) for kind in ("toxic = 1", "toxic = 0")]
    return fit_toxicity(*chosen, share)


def document_toxicity(spark: SparkSession, data_dir: str, limit: float = 0.3) -> DataFrame:
    """The toxicity of every document; a quarter of the labels, by the id's CRC32, is held out for testing."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= limit).cast("int")))
