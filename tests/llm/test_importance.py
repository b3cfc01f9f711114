"""Importance resampling against a plain version, and the bracket of its cutoff."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from draftwise.llm.importance import bracket, draw_highest, features, numbered, resample


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain_resample(docs, target, percent):
    held, wanted = (Counter(plain_bucket(f) for text in side for f in plain_features(text)[1]) for side in ([t for _, t in docs], target))
    s_all, t_all = sum(held.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        words, found = plain_features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((held[b] + 1) * (t_all + 10_000)))) for b in map(plain_bucket, found))
        draw = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))), None, words])
    able = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(row[:5]) for row in rows)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = "The café naïve ÀB über 42nd x-ray Straße 北京 don't A.B. İstanbul".split()
    docs = [(i, pick.choice((" ", "\n", "  ", "--")).join(pick.choices(words, k=pick.randrange(60)))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(120)]
    return docs + [(600, None), (601, ""), (602, "..."), (603, "one"), (604, "two words"), (605, "word " * 600_000)]


def test_equals_plain_version(spark, texts):
    docs = spark.createDataFrame([(k, t, 9, "x") for k, t in texts], "doc_id long, text string, score int, rank string").repartition(7)
    target = spark.createDataFrame([("the café 42nd",), (None,), ("x-ray of Über",)], "text string")
    for percent in (5, 60, 100):
        found = resample(docs, target, percent).select("doc_id", "n_features", "weight", "score", "rank")
        assert sorted(map(tuple, found.collect())) == plain_resample(texts, ["the café 42nd", None, "x-ray of Über"], percent)


def test_long_texts_are_counted_once_at_the_borders():
    text = " ".join(random.Random(1).choices(["alpha", "b", "gamma2"], k=500_000))
    parts = list(features(text.encode()))
    assert len(parts) > 1 and sum(n for n, _ in parts) == 500_000
    assert Counter(b for _, found in parts for b in found.tolist()) == Counter(map(plain_bucket, plain_features(text)[1]))


def test_bracket_widens_until_it_holds(spark):
    scores = spark.createDataFrame([(i, 0 if i % 3 else i * i) for i in range(3000)], "doc_id long, score long").repartition(5)
    rows = sorted((-r["score"], r["doc_id"]) for r in scores.collect())
    for take in (1, 150, 999, 1001, 2500, 3000):
        for accuracy in (3, 1000):
            low, high, above = bracket(scores, take, 3000, accuracy)
            assert above == (0 if high is None else sum(-s > high for s, _ in rows)) < take
            assert (low is None or -rows[take - 1][0] >= low) and (high is None or -rows[take - 1][0] <= high)
            drawn = scores.where(draw_highest(scores, take, accuracy)).collect()
            assert sorted((-r["score"], r["doc_id"]) for r in drawn) == rows[:take]


def test_edges(spark, texts):
    docs = spark.createDataFrame(texts[:50] + [(None, texts[7][1] + " more" * 30)] * 3, "doc_id long, text string")
    empty = docs.limit(0)
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty, 50).where("rank is not null").count() == resample(docs, empty, 50).where("n_words >= 20").count() // 2
    repeated = docs.where("doc_id = 7").union(docs.where("doc_id = 7")).withColumn("text", F.lit("w " * 30))
    assert sorted(r["rank"] or 0 for r in resample(repeated, docs, 50).collect()) == [0, 1]
    assert numbered(empty, "place", F.col("doc_id")).count() == 0
