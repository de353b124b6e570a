"""Whitening of embeddings along their exact principal components.

Components are rounded down to whole numbers, so the scatter matrix of all vectors is
an exact integer matrix. Its characteristic polynomial is found modulo many primes, by
reduction to Hessenberg form, and put together by Chinese remaindering. The polynomial
has only real roots, so the sign changes of its shifted coefficients count the roots
above any point; halving intervals isolates each eigenvalue to many digits. Inverse
iteration in high precision then finds the null space that belongs to it. Nothing is
lost to rounding until vectors are projected.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from decimal import Decimal
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.vectors import finite_vectors, scaled
from ordermill.sources.shared import saved

SCALE = 64        # whole steps per unit of a vector's component
COMPONENTS = 32
ROWS = 4096       # vectors multiplied at once
FRACTION = 96     # binary digits of an eigenvalue after the point
DIGITS = 70       # decimal digits of the inverse iteration


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding, as Python integers."""
    most = len(rows) * int(np.abs(rows).max(initial=0)) ** 2
    if most < 1 << 53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def scatter(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors n, their sums S, and n times the products' sums minus S times S."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                whole = scaled(batch["vector"].iloc[at:at + ROWS], SCALE)
                total = total + products(np.hstack([np.ones((len(whole), 1), np.int64), whole]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "sum": [Decimal(v) for v in total[i, j]]})

    parts = rows.select("vector").mapInPandas(summed, "i int, j int, sum decimal(38,0)")
    entries = parts.groupBy("i", "j").agg(F.sum("sum").cast("decimal(38,0)").alias("sum")).collect()
    if not entries:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    both = np.zeros((max(e["i"] for e in entries) + 1,) * 2, object)
    for i, j, value in entries:
        both[i, j] = both[j, i] = int(value)
    count, sums = both[0, 0], both[0, 1:]
    return count, sums, count * both[1:, 1:] - np.outer(sums, sums)


def primes(bound: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product exceeds ``bound``."""
    found, product, at = [], 1, (1 << 31) - 1
    while product <= bound:
        # These four bases decide for every number of this size.
        odd, twos = at - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        powers = [[pow(base, odd << i, at) for i in range(twos)] for base in (2, 3, 5, 7)]
        if all(p[0] == 1 or at - 1 in p for p in powers):
            found.append(at)
            product *= at
        at -= 2
    return found


def characteristic(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, the constant one first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap, back = [k + 1, k + 1 + below[0]], [k + 1 + below[0], k + 1]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % prime).sum(axis=1)) % prime
    # Row m is the polynomial of the leading m x m part.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for m in range(1, size + 1):
        weights, chain = [int(h[m - 1, m - 1])], 1
        for i in range(m - 2, -1, -1):
            chain = chain * int(h[i + 1, i]) % prime
            weights.append(int(h[i, m - 1]) * chain % prime)
        taken = (np.array(weights)[:, None] * leading[m - 1::-1] % prime).sum(axis=0)
        leading[m] = (np.roll(leading[m - 1], 1) - taken) % prime
    return leading[size]


def polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), the constant one first; each prime is one task's work."""
    size = len(matrix)
    # No eigenvalue is negative, so by the inequality of means no coefficient exceeds this.
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size
    chosen = primes(bound)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rest=[characteristic(matrix, p) for p in batch["prime"].tolist()])

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(tasks)
             .mapInPandas(residues, "prime long, rest array<long>").collect())
    whole, product = np.zeros(size + 1, object), 1
    for prime, rest in found:
        step = (np.array(rest, object) - whole) * pow(product, -1, prime) % prime
        whole, product = whole + product * step, product * prime
    return [int(c - product if 2 * c > product else c) for c in whole]


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots, falling and repeated as often as they occur,
    in steps of 2 ** -FRACTION. All roots must be real and none negative."""
    size = len(coefficients) - 1
    scaled_up = [c << FRACTION * (size - i) for i, c in enumerate(coefficients)][::-1]

    def above(place: int) -> int:
        """How many roots exceed ``place``: the sign changes after shifting it to zero."""
        shifted = list(scaled_up)
        for end in range(size, 0, -1):
            for i in range(1, end + 1):
                shifted[i] += place * shifted[i - 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def odd_above(place: int) -> bool:
        value = 0
        for c in scaled_up:
            value = value * place + c
        return value < 0

    top = -scaled_up[1] + 1  # the roots' sum, and a step more
    counts, roots = {0: above(0), top: 0}, []
    for rank in range(1, min(count, counts[0]) + 1):
        low = max(p for p, n in counts.items() if n >= rank)
        high = min(p for p, n in counts.items() if n < rank)
        while high - low > 1 + (low >> FRACTION):
            middle = (low + high) // 2
            if counts[low] - counts[high] == 1:  # one root is left in between
                more = odd_above(middle) != bool(counts[high] % 2)
                counts[middle] = counts[high] + more
            else:
                counts[middle] = above(middle)
            low, high = (middle, high) if counts[middle] >= rank else (low, middle)
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector of ``matrix`` for each root, at right angles to those before it."""
    size, found = len(matrix), []
    with decimal.localcontext(prec=DIGITS):
        exact = np.vectorize(Decimal, otypes=[object])(matrix)
        tiny = Decimal(10) ** -DIGITS * max(abs(exact).max(), 1)

        def upright(vector: np.ndarray) -> np.ndarray:
            for other in found:
                vector = vector - other * (other @ vector)
            return vector / (vector @ vector).sqrt()

        for root in roots:
            rows = exact - np.diag([Decimal(root) / (1 << FRACTION)] * size)
            steps = []
            for k in range(size):  # elimination, kept to solve for more than one right side
                pivot = k + int(np.argmax(abs(rows[k:, k])))
                rows[[k, pivot]] = rows[[pivot, k]]
                rows[k, k] = rows[k, k] or tiny
                factor = rows[k + 1:, k] / rows[k, k]
                rows[k + 1:, k:] -= factor[:, None] * rows[k, k:]
                steps.append((pivot, factor))
            # Equal roots share their null space, so each starts from another vector.
            vector = upright(np.array([Decimal((len(found) + 2) * (i + 1) ** 2 % 101 + 1)
                                       for i in range(size)], object))
            for _ in range(3):
                for k, (pivot, factor) in enumerate(steps):
                    vector[[k, pivot]] = vector[[pivot, k]]
                    vector[k + 1:] -= factor * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - rows[k, k + 1:] @ vector[k + 1:]) / rows[k, k]
                vector = upright(vector)
            found.append(vector)
    return np.array(found, float).reshape(len(roots), size)


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector: ``key``, ``n`` (usable vectors), ``deviation`` (exact sum of
    (n * x - S) ** 2, x being the whole-numbered vector and S the sum of all), ``whitened``
    (its place along each component, in standard deviations), ``explained`` (each component's
    share of the variance) and ``identity_error`` (how far the whitened values' covariance is
    from the identity at most).

    Unusable are null and empty vectors and those with a null, NaN or infinite component; they
    and rows with a null key are left out. Repeated rows count each time. Directions without
    any variance are no components, so equal vectors give empty arrays and a null error.
    """
    rows = saved(finite_vectors(vectors, key, vector))
    count, sums, matrix = scatter(rows)
    trace = int(np.trace(matrix)) if count else 0
    roots = largest_roots(polynomial(rows.sparkSession, matrix), components) if trace else []
    axes = null_vectors(matrix, roots) if roots else np.zeros((0, len(matrix)))
    spread = np.array([isqrt(r << FRACTION) / (1 << FRACTION) for r in roots])
    explained = [r / (trace << FRACTION) for r in roots]

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = scaled(batch["vector"], SCALE)
            most = count * int(np.abs(whole).max()) + max(map(abs, sums))
            kind = np.int64 if len(sums) * most ** 2 < 1 << 63 else object
            centred = whole.astype(kind) * count - sums.astype(kind)
            yield pd.DataFrame({
                "_key": batch["_key"], "deviation": [Decimal(int(d)) for d in (centred ** 2).sum(axis=1)],
                "whitened": list(centred.astype(float) @ axes.T / spread)})

    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            values = np.stack(batch["whitened"].to_list())
            total = total + values.T @ values
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "sum": total[i, j]})

    places = saved(rows.mapInPandas(
        projected, f"_key {rows.schema['_key'].dataType.simpleString()}, deviation decimal(38,0), "
                   "whitened array<double>"))
    error = None
    if roots:
        # The values are centred already, so their products' means are their covariance.
        error = (places.select("whitened").mapInPandas(multiplied, "i int, j int, sum double")
                 .groupBy("i", "j").agg(F.sum("sum").alias("sum"))
                 .agg(F.max(F.abs(F.col("sum") / count - (F.col("i") == F.col("j")).cast("int")))).first()[0])
    return places.select(
        F.col("_key").alias(key), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all ``embeddings``: one row per vector and component, the strongest 32 at most.

    ``deviation`` is null where it exceeds the range of a BIGINT.
    """
    found = whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.select(
        "vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "explained",
        "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
