"""Personal data: patterns against plain regular expressions, and learned kinds on held-out lines.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from ordermill.llm import personal
from ordermill.llm.chain_model import LINE_END, ChainModel
from ordermill.llm.personal_examples import LABELLED_LINES

HELD_OUT = """
My name is {name|Zoltan Petrescu}.
Name: {name|Wei Zhang}
Dear {name|Miriam Aldous}, your bill is due.
We saw {name|Mr. Klein} on Tuesday.
He lives at {address|77 Birch Lane} in town.
Address: {address|9 Bridge Street}
Phone: {local_phone|555-0190}
Call me at {local_phone|555-0111} tomorrow.
Date of birth: {birth_date|1970-01-31}
Geboren am {birth_date|17.06.1981} in Bremen.
Passport number: {account|P9988776}
IBAN: {account|FR00 9999 8888 7777}
The Great Wall was built over many years. It is long.
Invoice 2201 was paid on 2023-11-05. Nothing is open.
The Second Army crossed the river. Then it turned north.
""".strip().splitlines()

ODD_TEXTS = [
    None, "", "a@b", "x.y@mail.example.com,z@mail.example.org", "a@b.c%d@e.f", "@a.b @@ a@-.-", "é@ex.com",
    "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 1..2.3.4 0001.2.3.4", "4111 1111 1111 1111 4111-1111-1111-1112",
    "+1 (555) 010-0199 +12 +4 ( ( 7 ++49 30 5550 1234.", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2 3",
    "name\nname: ", " x@y.zz", "🙂 a.b@c.de 🙂", "x y\tz\r\n"]


def plain_spans(text: str):
    """What the patterns give when they are matched as they stand."""
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(kinds):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", match[0])]
            check = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if [True, kind != 1 or max(map(int, match[0].split("."))) <= 255,
                    13 <= len(digits) <= 19 and check % 10 == 0, 9 <= len(digits) <= 15][kind]:
                yield kind, match.start(), match.end()


def test_patterns_match_as_they_stand():
    for text in ODD_TEXTS + ["".join(t) for t in itertools.product(["a.", "@", "1.", "+2", " 3", "-"], repeat=5)]:
        assert personal.pattern_spans(text or "") == list(plain_spans(text or "")), text


def test_learned_kinds_on_held_out_lines():
    model = personal.learned(LABELLED_LINES)
    plain = [personal.MARKED.sub(r"\2", line) for line in HELD_OUT]
    found = [[(personal.LEARNED[k], text[a:b]) for k, a, b in spans]
             for text, spans in zip(plain, personal.labelled(model, plain))]
    right = [spans == [(m[1], m[2]) for m in personal.MARKED.finditer(line)] for spans, line in zip(found, HELD_OUT)]
    assert sum(right) >= 0.9 * len(right), found


def test_best_labels_equal_all_labellings():
    model = ChainModel([["a", "b", "A"], ["b", "7"], ["a", "a"]], [[0, 1, 2], [1, 0], [2, 2]], 3, rounds=30)
    texts = [["a", "b", "b", "A", "7"], ["7"], [], ["b", "a"]]
    numbers = np.array([model.features[w] for t in texts for w in [*t, LINE_END]])
    best, scores, at = model.best(numbers), model.scores(numbers), 0
    for text in texts:
        size = len(text) + 1
        worth = {labels: sum(scores[at + i, x] for i, x in enumerate(labels))
                 + sum(model.moves[x, y] for x, y in zip(labels, labels[1:]))
                 for labels in itertools.product(range(3), repeat=size)}
        assert worth[tuple(best[at:at + size].tolist())] == pytest.approx(max(worth.values()), abs=1e-4)
        at += size


def test_scan_of_odd_documents(spark, documents):
    long = "word " * 200_000 + "My name is Anna Berg. a@b.cc"
    docs = documents([*enumerate([*ODD_TEXTS, long]), (0, "x@y.zz"), (0, "x@y.zz"), (None, "x@y.zz")])
    examples = spark.createDataFrame([(line,) for line in LABELLED_LINES], "line string")
    rows = personal.personal_data(docs, examples).collect()
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows}
    assert len(rows) == len(ODD_TEXTS) + 4 and spans[None] == spans[0] == [("email", 0, 6)]
    assert spans[len(ODD_TEXTS)] == [("email", len(long) - 6, len(long)), ("name", len(long) - 17, len(long) - 8)]
    for i, text in enumerate(ODD_TEXTS[1:], start=1):
        assert [s for s in spans[i] if s[0] in personal.PATTERNS] == [
            (personal.PATTERNS[k], a, b) for k, a, b in plain_spans(text)]


def test_scan_without_examples_or_documents(spark, documents):
    none = spark.createDataFrame([], "line string")
    assert [len(r["spans"]) for r in personal.personal_data(documents([(1, "My name is Anna Berg. a@b.cc")]), none).collect()] == [1]
    assert personal.personal_data(documents([]), none).collect() == []
