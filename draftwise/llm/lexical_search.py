"""Ranked lexical search the other way round: documents stream past an index of the searches.

Few items search many documents, so the inverted index holds the items' terms,
not the documents'. It is broadcast. Each task streams its documents' term
counts through it and keeps a bounded heap of the best documents per item; the
heaps of all tasks are merged. No document leaves its task, whatever the size
of the table. Items beyond what one index may hold are searched in turns.

The score is BM25 in integers, so it is the same on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm.text import term_runs
from draftwise.session import checkpoint_root
from draftwise.sources.tables import table_path

# Terms of items in one broadcast index.
INDEX_ENTRIES = 2_000_000


class ItemIndex(NamedTuple):
    """For each term, by number, the items that hold it: ``items[starts[t]:starts[t + 1]]``, and how often."""

    terms: dict[bytes, int]
    ids: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a whole text."""
    counts: Counter = Counter()
    for terms in term_runs(text):
        counts.update(terms)
    return counts


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_id, term, repeats``; equal rows count once, different texts of one id together."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(item, term, n) for item, text in zip(batch["item_id"], batch["text"]) for term, n in term_counts(text).items()]
            yield pd.DataFrame(rows, columns=["item_id", "term", "repeats"])

    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    return (rows.where("item_id is not null and text is not null").distinct()
            .mapInPandas(counted, "item_id long, term binary, repeats long")
            .groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")))


def build_index(entries: pd.DataFrame) -> ItemIndex:
    """The inverted index of ``item_id, term, repeats`` rows."""
    numbers, terms = pd.factorize(entries["term"])
    items, ids = pd.factorize(entries["item_id"])
    order = np.argsort(numbers, kind="stable")
    starts = np.concatenate([[0], np.bincount(numbers, minlength=len(terms)).cumsum()]).astype(np.int64)
    return ItemIndex({bytes(term): i for i, term in enumerate(terms)}, np.asarray(ids, np.int64), starts, items[order],
                     entries["repeats"].to_numpy(np.int64)[order])


def collection_counts(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with at least one term, all their terms, and in how many documents each term of the index occurs."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = index.value.terms
        held, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                counts = term_counts(text)
                documents, length = documents + bool(counts), length + counts.total()
                held[[terms[term] for term in counts.keys() & terms.keys()]] += 1
        found = held.nonzero()[0]
        yield pd.DataFrame({"term": [-1, -2, *found], "n": [documents, length, *held[found]]})

    found = docs.mapInPandas(counted, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"]
    return int(found.get(-1, 0)), int(found.get(-2, 0)), found.reindex(range(len(index.value.terms)), fill_value=0).to_numpy()


def term_weights(documents: int, frequencies: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how rare each term is."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)


class BestDocuments:
    """The ``most`` best documents of each item so far: higher scores first, then smaller ids."""

    def __init__(self, items: int, most: int):
        self.most, self.heaps = most, [[] for _ in range(items)]
        # What a document must beat: the last score kept and its id.
        self.score, self.doc = np.zeros(items, np.int64), np.full(items, np.iinfo(np.int64).min)

    def add(self, doc: int, items: np.ndarray, scores: np.ndarray) -> None:
        least = self.score[items]
        better = (scores > least) | (scores == least) & (doc < self.doc[items])
        for item, score in zip(items[better].tolist(), scores[better].tolist()):
            heap = self.heaps[item]
            if len(heap) < self.most:
                heapq.heappush(heap, (score, -doc))
            else:
                heapq.heapreplace(heap, (score, -doc))
            if len(heap) == self.most:
                self.score[item], self.doc[item] = heap[0][0], -heap[0][1]


def search_block(docs: DataFrame, entries: pd.DataFrame, most: int, saturation: int, length_share: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for the items of one index."""
    share = docs.sparkSession.sparkContext.broadcast
    index = share(build_index(entries))
    documents, length, frequencies = collection_counts(docs, index)
    weights = share(term_weights(documents, frequencies))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, ids, starts, items, repeats = index.value
        best, totals = BestDocuments(len(ids), most), np.zeros(len(ids), np.int64)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].tolist(), batch["text"]):
                counts = term_counts(text)
                known = counts.keys() & terms.keys()
                if not known:
                    continue
                held = np.array([terms[term] for term in known])
                times = np.array([counts[term] for term in known], np.int64)
                norm = 100 - length_share + length_share * counts.total() * documents // length
                gains = weights.value[held] * (10 ** 9 * times // (1000 * times + saturation * norm))
                sizes = starts[held + 1] - starts[held]
                # All entries of the document's terms, side by side.
                at = np.arange(sizes.sum()) + np.repeat(starts[held] - sizes.cumsum() + sizes, sizes)
                np.add.at(totals, items[at], repeats[at] * np.repeat(gains, sizes))
                touched = totals.nonzero()[0]
                best.add(doc, touched, totals[touched])
                totals[touched] = 0
        yield pd.DataFrame([(item, -doc, score) for item, heap in zip(ids, best.heaps) for score, doc in heap],
                           columns=["item_id", "doc_id", "score"])

    return docs.mapInPandas(searched, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
           saturation: int = 8, length_share: int = 75, index_entries: int = INDEX_ENTRIES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents that match each item's text best.

    Equal scores go to the smaller ``doc_id``. Only scores above 0 count, so an
    item may have fewer documents or none. ``length_share`` is how much of a
    term's worth depends on the document's length, in percent; the larger
    ``saturation``, the more do repeated terms count. Null and empty texts
    match nothing, rows without an id take no part, and repeated documents are
    found as rows of their own. Ids are integers.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.where(F.col(doc_col).isNotNull()).select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    entries = item_terms(items, item_col, text_col).checkpoint()
    turns = entries.count() // index_entries + 1
    found = None
    for turn in range(turns):
        own = entries.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toPandas()
        part = search_block(rows, own, most, saturation, length_share)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return search(docs, items)
