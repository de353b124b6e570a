"""Personal data in texts, found by patterns and by a linear-chain conditional random field.

E-mail addresses, IP addresses, card and phone numbers have a form that a pattern can
state. Names, postal addresses and numbers that look like any others are told apart by
the words around them: a model learns from a small labelled table how words of different
shapes follow each other, and the most probable labelling of each line is decoded. To
the model, a match of a pattern is a single word of its own kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from ordermill.llm.chain_model import LINE_END, TOKEN, ChainModel
from ordermill.llm.personal_examples import LABELLED_LINES

PATTERNS = ("email", "ip", "card", "phone")
LEARNED = ("name", "address", "local_phone", "birth_date", "account")
EXAMPLES = 5_000    # labelled lines that the model learns from at most
CAUTION = 0.7       # how much likelier (as a logarithm) each word of a learned kind must be than none
LONGEST = 12        # words and signs of a learned kind at most
AT_ONCE = 400_000   # characters labelled at once; a longer text takes several turns
MARKED = re.compile(r"\{(\w+)\|([^}]*)\}")

LOCAL_PART = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from each @ on
    so that a long run of letters is read only once."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    """Whether the last digit is right as the check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match that passes its test; kinds are places in PATTERNS."""
    found = [(0, *span) for span in emails(text)]
    for kind, pattern in enumerate((IP, CARD, PHONE), start=1):
        for match in pattern.finditer(text):
            if kind == 1:
                good = all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split("."))
            else:
                digits = re.sub("[^0-9]", "", match[0])
                good = 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15
            if good:
                found.append((kind, *match.span()))
    return found


def learned(lines: list[str]) -> ChainModel:
    """The model that fits ``lines``, in which personal data stands as {kind|text}."""
    texts, labels = [], []
    for line in lines:
        words, kinds, at = [], [], 0
        for mark in [*MARKED.finditer(line), None]:
            plain = TOKEN.findall(line[at:mark.start() if mark else len(line)])
            inside = TOKEN.findall(mark[2]) if mark else []
            words += plain + inside
            kinds += [0] * len(plain) + [LEARNED.index(mark[1]) + 1 if mark else 0] * len(inside)
            at = mark.end() if mark else at
        texts.append(words)
        labels.append(kinds)
    return ChainModel(texts, labels, len(LEARNED) + 1)


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """The text in parts of AT_ONCE characters at most, with their places; cut at line ends if possible."""
    at = 0
    while len(text) - at > AT_ONCE:
        cut = text.rfind("\n", at, at + AT_ONCE) + 1 or text.rfind(" ", at, at + AT_ONCE) + 1 or at + AT_ONCE
        yield at, text[at:cut]
        at = cut
    yield at, text[at:]


def labelled(model: ChainModel, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of what the model finds in each text; kinds are places in LEARNED.

    A name holds a capital letter, and everything else a digit. Longer rows of words than
    LONGEST are lists or noise.
    """
    words = [TOKEN.findall(text) + [LINE_END] for text in texts]
    labels = model.best(np.fromiter((model.features[w] for text in words for w in text), int), CAUTION)
    found, first = [], 0
    for text, tokens in zip(texts, words, strict=True):
        own, spans = labels[first:first + len(tokens) - 1], []
        first += len(tokens)
        if own.any():
            edges = np.flatnonzero(np.diff(own, prepend=0, append=0))
            places = [m.span() for m in TOKEN.finditer(text)]
            spans = [(int(own[a]) - 1, places[a][0], places[b - 1][1])
                     for a, b in zip(edges, edges[1:]) if own[a] and b - a <= LONGEST
                     and any(map(str.isdigit if own[a] > 1 else str.isupper, "".join(tokens[a:b])))]
        found.append(spans)
    return found


def personal_data(docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of (kind, start, end).

    Kinds are those of PATTERNS, then those of LEARNED; spans are in order of kind and place.
    Offsets count code points, and ``end`` is exclusive. The single string column of
    ``examples`` holds labelled lines, of which EXAMPLES at most are learned from; without any,
    only patterns count. Null and empty texts have no spans. Repeated documents and those with
    a null key are scanned like any others.
    """
    lines = [row[0] for row in examples.where(F.col(examples.columns[0]).isNotNull()).limit(EXAMPLES).collect()]
    model = learned(sorted(lines)) if lines else None
    names = PATTERNS + LEARNED

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scanned(bodies: pd.Series) -> pd.Series:
        found, waiting, size = [], [], 0

        def label():
            for (row, at, _), spans in zip(waiting, labelled(model, [w[2] for w in waiting]), strict=True):
                found[row] += [(len(PATTERNS) + kind, at + start, at + end) for kind, start, end in spans]
            waiting.clear()

        for row, body in enumerate(bodies.fillna("")):
            found.append(pattern_spans(body))
            if model is None:
                continue
            for kind, start, end in found[-1]:  # a word of its own, as long as the match
                body = body[:start] + chr(0xE000 + kind) * (end - start) + body[end:]
            for at, part in stretches(body):
                waiting.append((row, at, part))
                size += len(part)
                if size > AT_ONCE:
                    label()
                    size = 0
        if waiting:
            label()
        return pd.Series([[{"kind": names[k], "start": a, "end": b} for k, a, b in sorted(spans)]
                          for spans in found], dtype=object)

    return docs.select(F.col(key), scanned(text).alias("spans"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan all ``documents``: counts of the patterns' kinds, a digest of their places, and all spans."""
    examples = spark.createDataFrame([(line,) for line in LABELLED_LINES], "line string")
    found = personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"), examples)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
