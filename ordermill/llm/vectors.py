"""Vectors that arithmetic can use: finite, and all of one length."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, key: str, vector: str, *more: Column, multiple: int = 1) -> DataFrame:
    """The rows with a key and a vector of finite numbers, as ``_key``, ``vector`` and ``more``.

    Null and empty vectors, and those that hold a null, NaN or infinite component, are
    left out. Shorter vectors are filled up with zeros to the longest length, rounded up
    to a multiple of ``multiple``.
    """
    value = F.col(vector).cast("array<double>")
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & fit)
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    longest += -longest % multiple
    filled = F.concat(value, F.array_repeat(F.lit(0.0), F.lit(longest) - F.size(value)))
    return rows.select(F.col(key).alias("_key"), filled.alias("vector"), *more)


def scaled(column: pd.Series, factor: int, limit: int = 1 << 40) -> np.ndarray:
    """Each component times ``factor``, rounded down to whole numbers, one row per vector."""
    whole = np.floor(np.stack(column.to_list()) * factor)
    if np.abs(whole).max() > limit:
        raise ValueError(f"vectors hold components beyond {limit / factor:g}")
    return whole.astype(np.int64)
