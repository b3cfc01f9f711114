"""Fingerprints, trees and groups against brute force."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from draftwise.llm.near_pairs import fit_tree, group_roots, tree_pairs, tree_shards
from draftwise.llm.simhash import drop_near_duplicates, fingerprint, near_codes, near_duplicates


@pytest.mark.parametrize("spread", [0, 3, 64])
def test_tree_finds_every_pair(spread):
    draw = np.random.default_rng(spread)
    flips = draw.integers(0, 64, (1500, max(1, spread)))
    codes = np.bitwise_xor.reduce(np.uint64(1) << flips.astype(np.uint64), axis=1) if spread else np.full(300, 7, np.uint64)
    found = {(int(a), int(b)) for left, right in tree_pairs(codes, 4, leaf=20) for a, b in zip(left, right)}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    assert found == {(a, b) for a, b in zip(*np.nonzero(np.triu(near, 1)))}


@pytest.mark.parametrize("depth", [0, 1, 6])
def test_codes_near_in_a_part_share_a_shard(depth):
    draw = np.random.default_rng(depth)
    codes = draw.integers(0, 1 << 12, 1200, dtype=np.uint64)
    tree = fit_tree(codes[:300], depth, draw)
    together = np.zeros((len(codes),) * 2, bool)
    shards = list(tree_shards(tree, codes, 1))
    for _, rows in shards:
        together[np.ix_(rows, rows)] = True
    assert len(shards) > depth and together[np.bitwise_count(codes[:, None] ^ codes[None]) <= 1].all()
    if depth == 6:
        assert max(len(rows) for _, rows in shards) < 300


@pytest.mark.parametrize(("max_distance", "depth"), [(0, 8), (1, 3), (4, 0), (4, 2), (4, 8), (7, 5)])
def test_links_connect_what_is_near(spark, max_distance, depth):
    draw = np.random.default_rng(depth)
    # Unrelated codes, chains of codes a few bits apart, and many codes that share most bits.
    chains = [np.bitwise_xor.accumulate(np.append(draw.integers(0, 2**64, 1, np.uint64), np.bitwise_or.reduce(
        np.uint64(1) << draw.integers(0, 64, (30, 5), np.uint64), axis=1))) for _ in range(20)]
    codes = np.unique(np.concatenate([draw.integers(0, 2**64, 800, np.uint64), *chains, draw.integers(0, 1 << 14, 600, np.uint64)]).view(np.int64))
    near = np.bitwise_count(codes.view(np.uint64)[:, None] ^ codes.view(np.uint64)[None]) <= max_distance
    want = group_roots(len(codes), [np.nonzero(near)])
    table = spark.createDataFrame(pd.DataFrame({"code": np.repeat(codes, 2)})).repartition(3)
    found = near_codes(table, "code", max_distance, depth, sample=500).toPandas()
    places = [np.searchsorted(codes, found[side].to_numpy(np.int64)) for side in ("code", "near")]
    assert (group_roots(len(codes), [tuple(places)]) == want).all()


def test_group_roots():
    pairs = [(np.array([1, 2]), np.array([2, 5])), (np.array([4]), np.array([3])), (np.array([5]), np.array([0]))]
    assert group_roots(7, pairs).tolist() == [0, 0, 0, 3, 3, 0, 6]


def test_fingerprint_of_few_many_and_no_words():
    assert fingerprint(None) == fingerprint(" \n\t") == 0
    assert fingerprint("One  Two É") == xxhash.xxh64_intdigest("one two É".encode(), 42)
    words = [f"w{i % 977}" for i in range(300_000)]
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)], np.uint64)
    bits = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes) for b in range(64)]
    assert fingerprint(" ".join(words)) == sum(bit << b for b, bit in enumerate(bits))


def test_groups_and_what_is_kept(spark):
    pick = random.Random(1)
    long = [" ".join(f"w{pick.randrange(5000)}" for _ in range(400)) for _ in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(long)] + [(100 + i, t + " end", "y") for i, t in enumerate(long[:10])]
    rows += [(200, None, "z"), (201, "", "z"), (None, "only here once", "z"), (None, "only here once", "z"), (3, long[3], "x"), (3, long[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    codes = [fingerprint(t) for _, t, _ in rows]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in range(len(rows)) if (codes[i] ^ codes[j]).bit_count() <= 4) for i in range(len(rows))]
    want = {g: min((r[0] for r, own in zip(rows, label) if own == g and r[0] is not None), default=None) for g in set(label)}
    found = near_duplicates(docs).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in found))) == sorted(map(str, ((r[0], want[g]) for r, g in zip(rows, label))))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert drop_near_duplicates(docs.limit(0)).count() == 0
