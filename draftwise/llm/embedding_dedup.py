"""Near-duplicate embeddings by balanced binary codes and multi-index Hamming tables.

Iterative quantisation rotates the vectors so that their signs lose as little
as possible; the signs are the code. Short vectors are rotated several ways, so
that codes have 64 bits. Near vectors agree in most bits, hence in all bits but
one of at least one of several chunks of the code. Vectors with the same label
and such chunks meet in a bucket. First only ids and codes are sent there; the
original vectors follow for those that meet a similar code, and are compared by
cosine. Copies of a vector are compared once, and a bucket returns one row per
vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.near_pairs import group_roots
from draftwise.llm.samples import sample_rows
from draftwise.llm.vectors import stack, usable
from draftwise.operators.components import edge_components
from draftwise.session import checkpoint_root
from draftwise.sources.tables import table_path

CHUNK_BITS, CODE_BITS = 8, 64
# Codes further apart than this are not compared by cosine. Unit vectors at cosine 0.98 differ in about 4 of 64 bits.
MOST_BITS = 24
BUCKET = ["kind", "place", "at"]


def fit_rotation(sample: np.ndarray, rounds: int = 40, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation (at most 64 columns) of iterative quantisation (Gong and Lazebnik, 2011) for unit vectors.

    The centre is drawn back towards 0 until nearly all vectors are well away
    from it; around a centre in their midst, near vectors would lie on opposite sides.
    """
    mean = sample.mean(axis=0)
    centre = next(share * mean for share in np.linspace(1, 0, 21)
                  if share == 0 or np.quantile(np.linalg.norm(sample - share * mean, axis=1), 0.1) >= 0.7)
    spread = np.cov((sample - centre).T).reshape(len(centre), -1) if len(sample) > 1 else np.eye(len(centre))
    _, axes = np.linalg.eigh(spread)
    axes = axes[:, ::-1][:, :64]
    projected = (sample - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (left @ right).T
    return centre, axes @ rotation


def fit_code(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre, and as many rotations side by side as ``CODE_BITS`` columns take."""
    turns = -(-CODE_BITS // sample.shape[1])
    fitted = [fit_rotation(sample, seed=3 + turn) for turn in range(turns)]
    return fitted[0][0], np.hstack([rotation for _, rotation in fitted])[:, :CODE_BITS]


def fit_codes(sample: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The code of each length that the sampled vectors have."""
    codes = {}
    for length, vectors in sample.groupby(sample.str.len()):
        rows = stack(vectors)
        codes[int(length)] = fit_code(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    return codes


def chunks(vector: Column, codes: dict[int, tuple[np.ndarray, np.ndarray]]) -> Column:
    """The code of each vector as an array of chunks of ``CHUNK_BITS`` bits. Lengths too rare to be sampled are only rotated."""
    @F.pandas_udf("array<int>")
    def coded(vectors: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(vectors), dtype=object)
        for length, at in vectors.groupby(vectors.str.len()).indices.items():
            rows = stack(vectors.iloc[at])
            centre, rotation = codes.get(int(length)) or fit_code(np.zeros((1, int(length))))
            signs = (rows / np.linalg.norm(rows, axis=1, keepdims=True) - centre) @ rotation > 0
            found.iloc[at] = list(np.packbits(signs, axis=1).astype(np.int32))
        return found
    return coded(vector)


def _buckets(rows: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray, np.ndarray]]:
    """Each bucket of two or more: its place in the code, its rows by id, their codes' chunks, and which rows are at home there."""
    rows = rows.sort_values([*BUCKET, "id"], ignore_index=True)
    keys, codes = rows[BUCKET].to_numpy(np.int64), rows["code"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(len(rows), -1)
    ends = np.flatnonzero(np.append((keys[1:] != keys[:-1]).any(axis=1), True)) + 1
    starts = np.append(0, ends[:-1])
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        _, place, at = keys[start]
        yield place, rows.iloc[start:end], codes[start:end], codes[start:end, place] == at


def _meet_first(codes: np.ndarray, own: np.ndarray, other: np.ndarray, place: int) -> np.ndarray:
    """Whether the pairs of codes meet at no place before this one."""
    return ~(np.bitwise_count(codes[own, :place] ^ codes[other, :place]) <= 1).any(axis=1)


def _similar_codes(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that meet a similar code in their bucket, and meet it there first."""
    found = [rows.iloc[:0]]
    for place, bucket, codes, home in _buckets(rows):
        whole, met, residents = codes.view(np.uint64).ravel(), np.zeros(len(bucket), bool), np.flatnonzero(home)
        for asked in np.array_split(residents, len(residents) * len(bucket) // (1 << 21) + 1):
            own, other = np.nonzero(np.bitwise_count(whole[asked][:, None] ^ whole) <= MOST_BITS)
            own = asked[own]
            first = (own != other) & _meet_first(codes, own, other, place)
            met[own[first]] = met[other[first]] = True
        found.append(bucket[met])
    return pd.concat(found)


def _bucket_search(least: float):
    """Per vector of a group of buckets: copies of others linked to it there for the first time, and its group's first id.

    Vectors at home in a bucket are compared with all there; guests, one bit away, are compared with each other elsewhere.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for place, bucket, codes, home in _buckets(rows):
            ids, copies = bucket["id"].to_numpy(), bucket["copies"].to_numpy()
            units = stack(bucket["vector"])
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            links, pairs = np.zeros(len(ids), np.int64), []
            residents = np.flatnonzero(home)
            for start in range(0, len(residents), 1024):
                asked = residents[start:start + 1024]
                near = units[asked] @ units.T >= least
                near[np.arange(len(asked)), asked] = False
                own, other = np.nonzero(near)
                own = asked[own]
                # Vectors that also meet at an earlier place are counted there.
                first = _meet_first(codes, own, other, place)
                np.add.at(links, own[first], copies[other[first]])
                guest = first & ~home[other]
                np.add.at(links, other[guest], copies[own[guest]])
                pairs.append((own, other))
                if sum(len(a) for a, _ in pairs) > 1 << 20:
                    roots = group_roots(len(ids), pairs)
                    pairs = [(np.arange(len(ids)), roots)]
            roots = group_roots(len(ids), pairs)
            linked = (links > 0) | (roots != np.arange(len(ids)))
            found.append(pd.DataFrame({"id": ids[linked], "links": links[linked], "near": ids[roots[linked]]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "near": []}, dtype=np.int64)
    return search


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98, sample: int = 20_000, tasks: int = 1280) -> DataFrame:
    """One row per row: ``vec_id``, ``n_links`` (others with the same label and a cosine of at least ``least``) and ``component_id``.

    ``component_id`` is the smallest id reachable over links. Rows without a
    label or a usable vector link with nothing, nor do vectors of different
    lengths. The rotation is fitted on at most ``sample`` vectors; all are coded
    and compared. ``tasks`` groups of
    buckets must each fit in a worker's memory.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    valid = rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = valid.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    known = sample_rows(distinct.select("id", "vector"), "id", sample)
    if known.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    coded = distinct.select("id", F.xxhash64("label", F.size("vector")).alias("kind"), chunks(F.col("vector"), fit_codes(known["vector"])).alias("chunks"))
    code = F.aggregate("chunks", F.lit(0).cast("long"), lambda high, low: F.shiftleft(high, CHUNK_BITS).bitwiseOR(low.cast("long")))
    # Each vector is also a guest where one more bit of its chunk is set, so of two chunks one bit apart one visits the other.
    visited = F.array_distinct(F.transform(F.sequence(F.lit(-1), F.lit(CHUNK_BITS - 1)), lambda bit: F.when(bit < 0, F.col("value")).otherwise(
        F.col("value").bitwiseOR(F.pow(F.lit(2), bit).cast("int")))))
    entries = (coded.select("id", "kind", code.alias("code"), F.posexplode("chunks").alias("place", "value"))
               .select("id", "kind", "code", "place", F.explode(visited).alias("at")))
    task = F.pmod(F.xxhash64(*BUCKET), F.lit(tasks))
    similar = entries.groupBy(task).applyInPandas(_similar_codes, entries.schema)
    found = (similar.join(distinct.select("id", "copies", "vector"), "id")
             .groupBy(task).applyInPandas(_bucket_search(least), "id long, links long, near long")).checkpoint()
    groups = edge_components(found, "id", "near")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    marked = (distinct.join(links, "id", "left").join(groups, "id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(marked, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near-duplicate group, and whether it is the one to keep."""
    found = near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
