"""Source mixes against their targets, and packed pieces against the tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.mixing import PACKET, mixed, mixture
from ordermill.llm.packing import encoder, packed, plan, token_ids

ROWS = [(i, "w " * (i % 40 + 1), f"s{i % 3 if i % 2 else 0}") for i in range(300)] + [
    (900, None, "s1"), (901, "", None), (902, "one  two\nthree", None), (903, " x", None)]


def test_mix_meets_targets_and_is_repeatable(documents):
    got = {r.doc_id: r for r in mixed(documents(ROWS)).collect()}
    source = {i: s for i, _, s in ROWS}
    assert got.keys() == source.keys() and got[900].size == 0 and got[902].size == 3 and got[903].size == 1
    taken = defaultdict(int)
    for i, row in got.items():
        taken[source[i]] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    size = {source[i]: r.source_size for i, r in got.items()}
    target = {source[i]: r.target for i, r in got.items()}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 45 and target[s] <= 2 * size[s] for s in size)
    again = mixed(documents(random.Random(1).sample(ROWS, len(ROWS))).repartition(7)).collect()
    assert {r.doc_id: r.taken for r in again} == {i: r.taken for i, r in got.items()}


def test_mix_equals_a_queue_served_one_packet_at_a_time(documents):
    got = {r.doc_id: r for r in mixed(documents(ROWS)).collect()}
    order = {r.key: (r.turn, r.text) for r in documents(ROWS).select(
        F.col("doc_id").alias("key"), F.xxhash64("text", "source").alias("text"),
        F.xxhash64(F.lit(17), "doc_id", F.xxhash64("text", "source")).alias("turn")).collect()}
    queues = defaultdict(list)
    for i, _, source in sorted(ROWS, key=lambda r: (order[r[0]][0], r[0])):
        queues[source].append(i)
    packets = []
    for queue in queues.values():
        served = 0
        for copy in range(2):
            for i in queue:  # texts here are shorter than a packet
                served += got[i].size
                packets.append((served / got[i].target, order[i][0], i, copy))
    left, taken = sum(round(got[queue[0]].target) for queue in queues.values()), Counter()
    for _, _, i, _ in sorted(packets):
        taken[i] += min(left, got[i].size)
        left -= min(left, got[i].size)
    assert {i: r.taken for i, r in got.items()} == {i: taken[i] for i in got}


def test_repeated_rows_and_null_keys_take_part(documents, spark):
    rows = [(i, "w " * 10, "a") for i in range(30) for _ in range(2)] + [(None, "w " * 10 + str(i), "a") for i in range(40)]
    docs = documents(rows).withColumnsRenamed({"body": "_key", "hash": "_text"})
    got = mixture(docs, share=1.0).collect()
    assert abs(len(got) - 100) <= 2 and sum(r.doc_id is None for r in got) > 10
    assert mixture(docs).columns == docs.columns


def test_mixture_holds_whole_documents_near_the_targets(documents):
    docs = documents([*ROWS, (950, "long " * 5000, "s9")])
    text = {r.doc_id: r.text for r in docs.collect()}
    plan, rows = {r.doc_id: r for r in mixed(docs).collect()}, mixture(docs)
    got = rows.collect()
    assert rows.columns == docs.columns and all(r.text == text[r.doc_id] for r in got)
    copies = Counter(r.doc_id for r in got)
    assert all(abs(copies[i] * r.size - r.taken) <= r.size / 2 for i, r in plan.items() if i != 950)
    assert copies[950] >= 1
    words = defaultdict(int)
    for row in got:
        words[row.source] += plan[row.doc_id].size
    assert all(abs(words[r.source] - plan[r.doc_id].target) <= PACKET + 20 for r in got if r.source != "s9")
    assert mixed(documents([])).collect() == [] and mixture(documents([(1, None), (2, "")])).collect() == []


def test_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(60):
        size = rng.choice([7, 10, 32])
        counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, size + 1), rng.randint(1, size))}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [i for i, room in enumerate(free) if room >= length]
                if fits:
                    free[min(fits, key=lambda i: free[i])] -= length
                else:
                    free.append(size - length)
        used = {first + i // per for _, _, count, first, per, _ in plan(counts, size) for i in range(count)}
        assert len(used) == len(free)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json")


TEXTS = [(1, None), (2, ""), (3, "Hello  world\n\n it's 12,345 日本 \U0001f600"), (4, "a b c " * 3000),
         (5, "short"), (6, "short"), (7, "x" * 5000), (8, "fits " * 1023),
         (9, "one <|endoftext|> two<|endoftext|><|endoftext|>\n <|endoftext"), (10, "<|endoftext|>")] + [(20 + i, "word " * i) for i in range(60)]


def test_pieces_hold_the_tokenizer_s_ids_without_gaps(documents, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    pieces, places = defaultdict(list), defaultdict(list)
    for row in packed(documents([*TEXTS, (None, "x")]), tokenizer).collect():
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    for doc, text in TEXTS:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        rows = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.length for r in rows][1:] == [1024] * ((len(ids) - 1) // 1024)
        assert [r.start for r in rows] == [0, *np.cumsum([r.length for r in rows])[:-1]]
        assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in rows]
    assert [r.length for r in pieces[None]] == [2]
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]] and sum(held[-1]) <= 1024
    assert packed(documents([]), tokenizer).collect() == []


def test_encoder_reads_any_text_back(tokenizer):
    coder = encoder(tokenizer)
    for _, text in TEXTS:
        assert coder.decode(coder.encode(text or "", allowed_special="all")) == (text or "")


@pytest.mark.parametrize("blank", [" ", "\t", "\n", "\u3000 "])
def test_long_runs_of_blanks_keep_the_tokenizer_s_ids(tokenizer, blank):
    from tokenizers import Tokenizer

    run = blank * (2_000_000 // len(blank))
    for text in (f"a{run}b", run, f"{run}<|endoftext|>{blank * 12_000}.", f"x {blank * 9_999}y{blank * 10_001}\n5"):
        ids = token_ids(tokenizer, text)
        assert ids == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
