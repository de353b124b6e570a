"""Whitening and vector codes against plain numpy over all rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ordermill.llm.ball_trees import Forest
from ordermill.llm.codes import coded
from ordermill.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, label int, n string, whitened int"
UNUSABLE = [(900, None, 1, "x", 1), (901, [0.1, None] * 16, 1, "x", 1), (902, [float("nan")] * 32, 1, "x", 1),
            (903, [float("inf")] * 32, 1, "x", 1), (904, [], 1, "x", 1), (None, [0.5] * 32, 1, "x", 1)]


def vectors(count: int, seed: int = 3) -> np.ndarray:
    rows = np.random.default_rng(seed).normal(0, 0.2, (count, 32)).astype(np.float32)
    rows[:, 5] = 0.25          # no variance
    rows[10:20] = rows[9]      # equal rows
    return rows


def table(spark, rows: np.ndarray):
    given = [(i, row.tolist(), None if i % 7 == 0 else i % 3, "x", 1) for i, row in enumerate(rows)]
    return spark.createDataFrame(given + UNUSABLE, SCHEMA).repartition(3)


def test_whitened_values_equal_numpy(spark):
    rows = vectors(300)
    found = whitened(table(spark, rows)).orderBy("vec_id").toPandas()
    whole = np.floor(rows.astype(float) * 64)
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    order = np.argsort(-values)[:31]
    expected = centred @ axes[:, order] / np.sqrt(values[order])
    got = np.stack(found["whitened"])
    assert found["vec_id"].tolist() == list(range(300)) and got.shape == expected.shape
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][0], values[order] / values.sum(), rtol=1e-9)
    exact = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(row, whole.sum(axis=0))) for row in whole]
    assert found["deviation"].map(int).tolist() == exact
    assert found["identity_error"][0] < 1e-9


def test_equal_variances_give_a_full_set_of_components(spark):
    corners = np.vstack([np.eye(4), -np.eye(4)])
    given = [(i, row.tolist(), 0, "x", 1) for i, row in enumerate(corners)]
    found = whitened(spark.createDataFrame(given, SCHEMA)).toPandas()
    assert list(found["explained"][0]) == pytest.approx([0.25] * 4)
    assert found["identity_error"][0] < 1e-9


def test_whitening_without_variance_has_no_components(spark):
    same = spark.createDataFrame([(i, [0.5] * 4, 0, "x", 1) for i in (1, 1, 2)], SCHEMA)
    assert [len(r["whitened"]) for r in whitened(same).collect()] == [0, 0, 0]
    assert whitened(spark.createDataFrame(UNUSABLE, SCHEMA)).collect() == []


def plain_codes(rows: np.ndarray, parts: int, entries: int, rounds: int):
    cut = np.floor(rows.astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squared = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        nearest = squared.argmin(axis=2)
        for part in range(parts if turn < rounds else 0):
            for entry in range(len(books[part])):
                owned = cut[nearest[:, part] == entry, part]
                if len(owned):
                    books[part, entry] = owned.sum(axis=0) // len(owned)
    return [bytes(row).hex() for row in nearest.astype(np.uint8)], squared.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("count", [500, 20])
def test_codes_equal_plain_k_means(spark, count):
    rows = vectors(count)
    found, books = coded(table(spark, rows))
    found = found.orderBy("vec_id").toPandas()
    codes, errors, expected = plain_codes(rows, 16, 64, 2)
    assert found["code"].tolist() == codes and found["error"].tolist() == errors.tolist()
    assert np.array_equal(books, expected)
    labels = [None if i % 7 == 0 else i % 3 for i in range(count)]
    by_label = {x: sum(e for e, y in zip(errors.tolist(), labels) if x == y) for x in set(labels)}
    assert found["label_error"].tolist() == [by_label[x] for x in labels]


def test_codes_of_an_empty_table(spark):
    found, books = coded(spark.createDataFrame(UNUSABLE, SCHEMA))
    assert found.collect() == [] and books.size == 0


def test_trees_find_the_first_of_the_nearest_candidates():
    random = np.random.default_rng(5)
    rows = random.integers(-6, 6, (3000, 2, 3))            # small numbers, so that many are equally near
    candidates = random.integers(-6, 6, (2, 40, 3))
    candidates[:, 20] = candidates[:, 3]                   # and one candidate repeats another
    squared = ((rows[:, :, None] - candidates) ** 2).sum(axis=3)
    trees = Forest.from_bytes(Forest.grown(rows).to_bytes())
    owners, distance = trees.nearest(candidates)
    assert np.array_equal(owners, squared.argmin(axis=2)) and np.array_equal(distance, squared.min(axis=2))
    sums, counts = trees.shares(candidates)
    for part in range(2):
        for entry in range(40):
            owned = rows[owners[:, part] == entry, part]
            assert counts[part, entry] == len(owned) and np.array_equal(sums[part, entry], owned.sum(axis=0))


def test_digest_of_codebooks_is_stable(spark):
    digests = {hashlib.sha256(coded(table(spark, vectors(90)).repartition(n))[1].tobytes()).hexdigest() for n in (1, 4)}
    assert len(digests) == 1
