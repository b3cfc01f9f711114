"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document gets a 64-bit fingerprint of its word shingles. Documents with
fingerprints at most ``max_distance`` bits apart are linked, and linked
documents form groups, transitively.

The fingerprints are dealt to shards by vantage-point trees: each split parts
them by their Hamming distance from a vantage point, and those near the border
go to both sides, so that no pair is lost. Distances of unrelated 64-bit codes
all lie around 32, where borders of four bits would take in most codes. So the
bits are cut into parts with a tree each: two near fingerprints differ in at
most one bit of some part, and borders are one bit wide. A shard returns one
link per fingerprint (to the first of its group there), never all pairs. Copies
share a fingerprint and are searched once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.near_pairs import fit_tree, group_roots, tree_pairs, tree_shards
from draftwise.llm.samples import sample_rows
from draftwise.llm.text import word_runs
from draftwise.operators.components import edge_components
from draftwise.session import checkpoint_root
from draftwise.sources.tables import table_path


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's lower-cased ``width``-word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 hashes have it. A
    shorter text is one shingle; a text without words, or null, gives 0.
    """
    ones, count, words = np.zeros(64, np.int64), 0, []
    for words in word_runs((text or "").encode("utf-8", "surrogatepass").lower(), width - 1):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(hashes)
    if not count:
        return xxhash.xxh64_intdigest(b" ".join(words), seed) if words else 0
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, width: int = 4, seed: int = 42) -> Column:
    """``fingerprint`` of a text column, as a signed long."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width, seed) for t in texts], np.uint64).view(np.int64))
    return signed(text)


def near_codes(codes: DataFrame, column: str, max_distance: int = 4, depth: int = 8, sample: int = 5000) -> DataFrame:
    """Links ``code, near`` that connect all codes of ``column`` at most ``max_distance`` bits apart, transitively.

    Each part of the bits has a tree of up to ``2 ** depth`` shards, fitted on at most
    ``sample`` codes. A shard must fit in a worker's memory at 16 bytes a
    code, so raise ``depth`` with the number of different codes (8 serve a billion).
    Null codes link with nothing.
    """
    count = max_distance // 2 + 1
    reach = max_distance // count
    edges = [64 * i // count for i in range(count + 1)]
    parts = [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    distinct = codes.select(F.col(column).alias("code")).where("code is not null").distinct()
    known = sample_rows(distinct, "code", sample)["code"].to_numpy(np.int64).view(np.uint64)
    draw = np.random.default_rng(4)
    trees = [fit_tree(known & part, depth, draw) for part in parts]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["code"].to_numpy(np.int64)
            for place, (part, tree) in enumerate(zip(parts, trees)):
                dealt = list(tree_shards(tree, own.view(np.uint64) & part, reach))
                yield pd.DataFrame({"part": place, "shard": np.repeat([number for number, _ in dealt], [len(rows) for _, rows in dealt]),
                                    "code": own[np.concatenate([rows for _, rows in dealt])]})

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["code"].to_numpy(np.int64))
        roots = group_roots(len(own), tree_pairs(own.view(np.uint64), max_distance, parts[key[0]], reach))
        linked = np.flatnonzero(roots != np.arange(len(own)))
        return pd.DataFrame({"code": own[linked], "near": own[roots[linked]]})

    return (distinct.mapInPandas(deal, "part int, shard int, code long")
            .groupBy("part", "shard").applyInPandas(search, "code long, near long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, seed: int = 42,
                    max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``code`` (fingerprint), ``component`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group. Null ids are
    ignored there; a group with no id at all has a null one. ``component`` is
    the group's smallest fingerprint and tells groups apart. Null and empty
    texts have fingerprint 0 and are grouped like others. ``text_hash`` tells
    rows apart that share an id. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                         fingerprint_column(F.col(text_col), width, seed).alias("code")).checkpoint()
    groups = edge_components(near_codes(marked, "code", max_distance), "code", "near")
    codes = (marked.groupBy("code").agg(F.min("doc_id").alias("first"))
             .join(groups.withColumnRenamed("id", "code"), "code", "left")
             .select("code", "first", F.coalesce("component", "code").alias("component")))
    smallest = codes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = codes.join(smallest, "component").select("code", "component", "component_id")
    return marked.join(named, "code").select("doc_id", "text_hash", "code", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, null last.

    Rows with that id and the same text are one document, so repeated rows go
    as well. Takes the options of ``near_duplicates``; keeps all columns.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = found.groupBy("component").agg(F.min(order).alias("kept")).select(F.struct("kept.doc_id", "kept.text_hash").alias("_document"))
    document = F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    return (docs.select(F.struct("*").alias("row"), document.alias("_document")).join(kept, "_document", "left_semi")
            .dropDuplicates(["_document"]).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
