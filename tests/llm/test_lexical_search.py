"""Ranked search against a plain version over all pairs of items and documents."""

import math
import random
import re
from collections import Counter

import pytest

from draftwise.llm.lexical_search import search

DOCS = "doc_id long, text string, score int, item_id string"


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found)


def plain_search(docs, items, most=10):
    docs = [(key, plain_terms(text)) for key, text in docs]
    count, length = sum(bool(terms) for _, terms in docs), sum(terms.total() for _, terms in docs)
    df, rows = Counter(term for _, terms in docs for term in terms), []
    for item, text in items:
        found = []
        for key, terms in docs:
            m = 25 + 75 * terms.total() * count // length
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t, n in plain_terms(text).items() if terms[t])
            found += [(-score, key)] * (score > 0)
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:most], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Mé", "ST", "北", "x7") for b in ("lo", "ri", "TU", "ß")]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, pick.choice((" ", "-", "\n")).join(pick.choices(words, weights, k=pick.randrange(1, 40)))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(200)] + [(900, None), (901, ""), (902, "?!"), (903, "kalo " * 400_000), (904, "unheard")]
    items = [(i, " ".join(pick.choices(words, k=pick.randrange(1, 9)))) for i in range(30)]
    return docs, items + [(50, docs[3][1]), (51, "none of these"), (52, ""), (53, None), (54, "kalo KALO kalo")]


def test_equals_plain_version(spark, texts):
    docs, items = texts
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], DOCS).repartition(9)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    for entries in (10 ** 6, 40):
        found = search(table, asked, index_entries=entries).select("item_id", "rank", "doc_id", "score")
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_edges(spark, texts):
    docs, asked = spark.createDataFrame(texts[0][:20] + [(None, texts[0][0][1])], "doc_id long, text string"), spark.createDataFrame(texts[1], "item_id long, text string")
    assert search(docs.limit(0), asked).count() == 0 == search(docs, asked.limit(0)).count()
    twice = docs.where("doc_id = 1").union(docs.where("doc_id = 1")).union(docs.where("doc_id = 2"))
    found = search(twice, twice.select("doc_id", "text").limit(1), item_col="doc_id")
    assert found.where("doc_id = 1").count() in (0, 2)
