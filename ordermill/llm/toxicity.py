"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words of any length, their beginnings, so that inflected forms count together,
and, in runs of letters without spaces, all short sequences. Every term of the labelled
examples is tested for a link with the label; those that occur in toxic texts about as
often as in others have no weight, however common they are. Inverse document frequencies are counted
over all documents. The labelled examples form an inverted index whose postings are cut into
blocks with the largest weight of each term. These bound a block's best cosine, so most blocks
are skipped and the neighbours are still exact. Near examples vote by distance; the votes are
calibrated on the examples themselves, each left out of its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.shared import saved

EXAMPLES = 20_000   # labelled rows that the examples are taken from
STEMS = (4, 5, 6)   # letters at the beginning of a longer word that make a term of their own
LONG_RUN = 24       # letters beyond which a word is taken for several written together
LINK = 15.0         # likelihood ratio (G) of a term and the label; chance gives it once in 10,000 terms
SHIFT = 2.0         # how far a term shifts the log odds of the label; less says little about one text
BLOCK = 64
NEIGHBOURS = 15
WORD = re.compile(r"\w+")
#: Thai to Khmer, Japanese and Chinese characters: scripts that write words without spaces.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def terms_of(word: str) -> set[str]:
    """The terms of a lower-case word: itself, its beginnings, and what may be words inside it."""
    if UNSPACED.search(word):
        return {word[i:i + n] for n in (1, 2, 3, 4) for i in range(len(word) - n + 1)}
    if len(word) > LONG_RUN:
        return {word[i:i + n] for n in (3, 4, 5, 6) for i in range(len(word) - n + 1)}
    return {word} | {word[:n] + "*" for n in STEMS if len(word) > n}


class Telling(dict):
    """The numbers of a word's terms among the given ones."""

    def __init__(self, terms: list[str]):
        self.number = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: str) -> list[int]:
        if len(self) > 1_000_000:
            self.clear()
        found = sorted(self.number[t] for t in terms_of(word) if t in self.number)
        if len(word) <= LONG_RUN:
            self[word] = found
        return found

    def counted(self, text: str | None) -> list[tuple[int, int]]:
        """(term, count) of the text, in order."""
        found: Counter = Counter()
        for word, count in Counter(WORD.findall((text or "").lower())).items():
            for term in self[word]:
                found[term] += count
        return sorted(found.items())


def link(with_a: str, with_b: str, all_a: float, all_b: float) -> Column:
    """Likelihood ratio G of a term and a label, from the texts of both kinds that hold the term."""
    held = F.col(with_a) + F.col(with_b)
    parts = []
    for seen, total in ((F.col(with_a), all_a), (F.col(with_b), all_b)):
        share = F.lit(total / (all_a + all_b))
        for count, expected in ((seen, held * share), (F.lit(total) - seen, (F.lit(all_a + all_b) - held) * share)):
            parts.append(F.when(count > 0, count * F.log(count / expected)).otherwise(0.0))
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


class Examples:
    """Exact nearest neighbours among weighted unit vectors, by a block-max index."""

    def __init__(self, vectors: list[dict[int, float]]):
        # Examples with the same main term stand together, so that blocks differ.
        self.order = sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get), i))
        self.blocks = -(-len(vectors) // BLOCK)
        best: dict[int, dict[int, float]] = {}
        self.postings: list[dict[int, tuple[list, list]]] = [{} for _ in range(self.blocks)]
        for place, i in enumerate(self.order):
            block, slot = divmod(place, BLOCK)
            for term, weight in vectors[i].items():
                largest = best.setdefault(term, {})
                largest[block] = max(largest.get(block, 0.0), weight)
                slots, weights = self.postings[block].setdefault(term, ([], []))
                slots.append(slot)
                weights.append(weight)
        self.best = {term: (np.array([*largest]), np.array([*largest.values()])) for term, largest in best.items()}

    def nearest(self, vector: dict[int, float], count: int) -> list[tuple[float, int]]:
        """(cosine, example) of the ``count`` nearest that share a term, nearest first."""
        bounds = np.zeros(self.blocks)
        for term, weight in vector.items():
            if term in self.best:
                blocks, largest = self.best[term]
                bounds[blocks] += weight * largest
        found: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == count and bounds[block] < -found[-1][0] - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for term, weight in vector.items():
                if term in self.postings[block]:
                    slots, weights = self.postings[block][term]
                    cosines[slots] += np.multiply(weights, weight)
            found += [(-cosines[s], self.order[block * BLOCK + s]) for s in np.flatnonzero(cosines)]
            found = sorted(found)[:count]
        return [(-cosine, i) for cosine, i in found]


def rising(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of the labels on the scores, as points to interpolate between."""
    pools: list[list[float]] = []
    for score, label in sorted(zip(scores.tolist(), labels.tolist(), strict=True)):
        pools.append([score, label, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][2] + last[0] * last[2]) / (pools[-1][2] + last[2]),
                         pools[-1][1] + last[1], pools[-1][2] + last[2]]
    fit = np.array(pools)
    return fit[:, 0], fit[:, 1] / fit[:, 2]


class Votes:
    """Scores of term vectors from the labelled examples near them."""

    def __init__(self, examples: pd.DataFrame, idf: np.ndarray):
        self.idf = idf
        groups: dict[tuple, list] = {}
        for key, terms, label in zip(examples["_key"], examples["terms"], examples["toxic"], strict=True):
            group = groups.setdefault(tuple(map(tuple, terms)), [key, 0, 0])
            group[0], group[1], group[2] = min(group[0], key), group[1] + 1, group[2] + int(label)
        self.base = (sum(g[2] for g in groups.values()) + 1) / (sum(g[1] for g in groups.values()) + 2)
        _, total, toxic = groups.pop((), [None, 0, 0])
        self.silent = (toxic + self.base) / (total + 1)  # texts without any term
        self.groups = list(groups.values())
        self.index = Examples([self.vector(g) for g in groups]) if groups else None
        if groups:
            raw, truth = [], []
            for i, terms in enumerate(groups):
                for label, times in ((1, self.groups[i][2]), (0, self.groups[i][1] - self.groups[i][2])):
                    if times:
                        score = self.vote(self.near(terms), (i, label))
                        raw += [score] * times
                        truth += [label] * times
            self.fit = rising(np.array(raw), np.array(truth))

    def vector(self, terms) -> dict[int, float]:
        weights = {t: (1 + np.log(c)) * self.idf[t] for t, c in terms}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    def near(self, terms) -> list[tuple[float, int]]:
        return self.index.nearest(self.vector(terms), NEIGHBOURS)

    def vote(self, near, without=(None, 0)) -> float:
        total, toxic = 1.0, self.base
        for cosine, i in near:
            weight = 1 / (1.05 - min(cosine, 1))
            total += weight * (self.groups[i][1] - (i == without[0]))
            toxic += weight * (self.groups[i][2] - (without[1] if i == without[0] else 0))
        return toxic / total

    def score(self, terms) -> tuple[float, list]:
        """Calibrated score and the keys of the examples that voted."""
        if not terms or self.index is None:
            return self.silent, []
        near = self.near(terms)
        return float(np.interp(self.vote(near), *self.fit)), [self.groups[i][0] for _, i in near]


def toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "toxic", examples: int = EXAMPLES) -> DataFrame:
    """One row per document: ``key``, ``score`` (0 to 1), ``terms`` that counted and
    ``examples``, the keys of the labelled documents nearest to it.

    ``labels`` holds ``key`` and ``label`` (1 or 0); at most ``examples`` of them
    are used, chosen by hash. A text without any telling term, such as a null or
    empty one, gets the share of toxic ones among such examples. Without labels
    every score is one half. Rows with a null key are left out.
    """
    known = (labels.select(F.col(key).alias("_key"), F.col(label).alias("toxic"))
             .where("_key is not null and toxic in (0, 1)").dropDuplicates(["_key"])
             .orderBy(F.xxhash64("_key"), "_key").limit(examples))
    body = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("text"))
    taught = body.join(F.broadcast(known), "_key")

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(WORD.findall((text or "").lower()))
                both[int(toxic)].update({"", *(t for word in words for t in terms_of(word))})
            terms = list(both[0] | both[1])
            yield pd.DataFrame({"term": terms, "clean": [both[0][t] for t in terms],
                                "toxic": [both[1][t] for t in terms]})

    counts = saved(taught.mapInPandas(present, "term string, clean long, toxic long")
                   .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    all_clean, all_toxic = (counts.where("term = ''").select("clean", "toxic").first() or (0, 0))
    odds = lambda held, total: F.log((F.col(held) + 0.5) / (total + 1.0))
    # Terms of at most `examples` texts, most of which chance explains.
    chosen = sorted(r[0] for r in counts.where("term <> ''")
                    .where(F.abs(odds("toxic", all_toxic) - odds("clean", all_clean)) > SHIFT)
                    .where(link("clean", "toxic", float(all_clean), float(all_toxic)) > LINK)
                    .select("term").collect()) if all_clean and all_toxic else []

    @F.pandas_udf("array<struct<term:int,count:int>>")
    def telling(texts: pd.Series) -> pd.Series:
        terms = Telling(chosen)
        return pd.Series([terms.counted(text) for text in texts], dtype=object)

    found = saved(body.join(F.broadcast(known), "_key", "left").select("_key", "toxic", telling("text").alias("terms")))
    seen = found.select(F.explode("terms.term").alias("term")).groupBy("term").count().collect()  # one row a term
    total = found.count()
    idf = np.ones(len(chosen))
    for term, times in seen:
        idf[term] = 1 + np.log(total / times)
    rows = found.where("toxic is not null").toPandas()  # at most `examples` rows
    votes = Votes(rows, idf) if len(rows) else None

    @F.pandas_udf("struct<score:double,terms:array<string>,examples:array<long>>")
    def judged(terms: pd.Series) -> pd.DataFrame:
        known_scores: dict[tuple, tuple] = {}
        out = []
        for row in terms:
            pairs = tuple((t["term"], t["count"]) for t in row)
            if pairs not in known_scores:
                score, near = votes.score(pairs) if votes else (0.5, [])
                known_scores[pairs] = score, [chosen[t] for t, _ in pairs], near
            out.append(known_scores[pairs])
        return pd.DataFrame(out, columns=["score", "terms", "examples"])

    return found.select(F.col("_key").alias(key), judged("terms").alias("judged")).select(
        key, "judged.score", "judged.terms", "judged.examples")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents``, learning only from labels outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scored = toxicity(spark.read.parquet(f"{source_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms", "examples")
