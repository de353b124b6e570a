"""Exact and near duplicates of texts and vectors against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from ordermill.llm.exact_text import directory, exact_text_groups
from ordermill.llm.links import components
from ordermill.llm.near_text import near_text_groups
from ordermill.llm.near_vectors import near_vector_groups


def smallest(pairs, items):
    """Smallest reachable item of each."""
    label = {i: i for i in items}
    for _ in items:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("share", [1 << 20, 25])
def test_components_with_chains_stars_and_odd_links(spark, share):
    pairs = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (205, 201)]
    rows = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    want = smallest(pairs, {x for p in pairs for x in p})
    got = {r.node: r.component for r in components(rows, "a", "b", share).collect()}
    assert got == {i: c for i, c in want.items() if i != c}


TEXTS = [(4, "a b  c"), (2, "a b\tc"), (9, "a b c"), (3, None), (5, ""), (6, " "), (7, "a b c"), (8, "A b c"),
         (10, "long " * 30_000), (11, "long\n" * 30_000), (None, "a b c"), (12, "퟿\U0001f600 ok")]


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_exact_groups_compare_bytes_even_when_hashes_collide(documents, hash_bits):
    normal = {i: re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for i, t in TEXTS if i is not None}
    got = {r.doc_id: r for r in exact_text_groups(documents(TEXTS), hash_bits=hash_bits).collect()}
    assert got.keys() == normal.keys()
    for i, row in got.items():
        same = [j for j in normal if normal[j] == normal[i]]
        digest = hashlib.sha256(normal[i].encode()).hexdigest()
        assert tuple(row)[1:] == (min(same), len(same), i == min(same), digest)


def test_exact_groups_of_one_huge_group_and_of_nothing(documents):
    rows = [(i, "same text") for i in range(500)] + [(1000 + i, f"text {i}") for i in range(100)]
    got = exact_text_groups(documents(rows)).collect()
    assert {r.doc_id for r in got if r.kept} == {0, *range(1000, 1100)}
    assert exact_text_groups(documents([])).collect() == []


def test_directory_doubles_until_buckets_fit_and_adds_pages_to_the_rest():
    counts = {0: 3, 1: 3, 5: 40, 6: 1}
    slots = {slot: (bucket, pages) for slot, bucket, pages in directory(counts, 3, 6)}
    assert slots == {0: (0, 1), 1: (0, 1), 5: (5, 7), 6: (6, 1)}


def simhash(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_texts_equal_all_pairs_of_fingerprints(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(50)] + ["Été", "ABC"]
    base = [rng.choices(words, k=400) for _ in range(6)]
    rows = []
    for i in range(90):
        text = list(base[i % 6])
        for _ in range(rng.randrange(3)):
            text[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, " \n"), (202, "one"), (203, "ONE"), (204, "one two"), (205, "one two"), (None, "x")]
    prints = {i: simhash(t) for i, t in rows if i is not None}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest(pairs, prints)
    got = {r.doc_id: (r.fingerprint, r.component_id, r.kept) for r in near_text_groups(documents(rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i], want[i] == i) for i in prints}
    assert near_text_groups(documents([])).collect() == []


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 24))
    vectors = np.repeat(centres, 4, axis=0)
    vectors += rng.normal(size=vectors.shape) * np.tile([0, .05, .2, .32], 150)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, rows[0][1]), (1001, [2 * x for x in rows[0][1]]), (1002, [1e-200 * x for x in rows[0][1]])]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None, 1.0]),
           (2005, [float("inf")] * 24)]
    unit = np.array([v for _, v in rows])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    ids = [i for i, _ in rows]
    want = smallest([(ids[a], ids[b]) for a, b in np.argwhere(close)], ids)
    frame = spark.createDataFrame([*rows, *odd, (None, [1.0] * 24)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vector_groups(frame).collect()}
    assert len(got) == len(rows) + len(odd)
    found = sum(got[i].n_links for i in ids)
    assert found <= close.sum() and found >= 0.99 * close.sum()
    assert np.mean([got[i].component_id == want[i] for i in ids]) > 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert near_vector_groups(frame.where("vec_id >= 2000")).count() == len(odd)
