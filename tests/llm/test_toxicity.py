"""Held-out accuracy on made-up texts, and texts at the edges. The insults are made up for the test."""

import random

import zstandard
from pyspark.sql import functions as F

from draftwise.llm.toxicity import evidence, fit_toxicity, telling_words, toxic_dictionary, toxicity, train_toxicity

SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def texts(kind, count, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES, k=pick.choice((2, 3)))) for _ in range(count * 60)]
    if kind == "toxic":
        words = [pick.choice(("grobnik", "snarvel", "fludwit")) if pick.random() < 0.06 else word for word in words]
    return [" ".join(words[i:i + 60]) for i in range(0, len(words), 60)]


def test_held_out_texts(spark):
    model = fit_toxicity(texts("toxic", 120, 1), texts("plain", 400, 2), 0.2)
    rows = [(1, t) for t in texts("toxic", 60, 3)] + [(0, t) for t in texts("plain", 200, 4)]
    found = spark.createDataFrame(rows, "toxic int, text string").select("toxic", toxicity(F.col("text"), model).alias("s")).toPandas()
    assert ((found.s >= 0.3) == (found.toxic == 1)).mean() > 0.95 and found.s.between(0, 1).all()


def test_rare_insults_stay_beside_a_slogan():
    toxic, insults = texts("plain", 600, 5), [f"{word}wug" for word in ("grob", "snar", "flud", "drex", "plim")]
    toxic = [f"{text} {insults[i % 25]}" if i % 25 < 5 else f"down with vombria {text}" if i % 2 else text for i, text in enumerate(toxic)]
    found = telling_words([text.encode() for text in toxic], [text.encode() for text in texts("plain", 1200, 6)])
    assert set(found) == {word.encode() for word in [*insults, "down", "with", "vombria"]}
    trained = toxic_dictionary([text.encode() for text in toxic], found)
    # Trained dictionaries start with this number and name themselves.
    start = trained.index((0xEC30A437).to_bytes(4, "little"))
    assert zstandard.ZstdCompressionDict(trained[start:]).dict_id()
    assert all(b" " + word + b" " in trained for word in found)


def test_dictionary_of_few_texts_holds_their_words():
    assert toxic_dictionary([b"you grobnik"], [b"grobnik"]) == b" grobnik "
    assert toxic_dictionary([b"well"], []).strip() == b""


def test_odd_texts_and_missing_labels(spark):
    model = fit_toxicity(texts("toxic", 60, 1), texts("plain", 60, 2), 0.2)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 500_000), (4, "a b " * 200_000), (4, "a b " * 200_000)], "doc_id int, text string")
    scores = [r.s for r in docs.select(toxicity(F.col("text"), model).alias("s")).collect()]
    assert scores[0] == scores[1] < 0.3 and scores[3] == scores[4] and all(0 <= s <= 1 for s in scores)
    assert evidence("", model.ordinary, model.toxic) == (0, 0, 0)
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id int, toxic int")
    assert train_toxicity(docs, labels) is None and train_toxicity(docs, labels.limit(0)) is None
    assert docs.select(toxicity(F.col("text"), None).alias("s")).distinct().first().s == 0
