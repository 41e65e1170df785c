"""Token alignment, conversation repair and sequence exchange on small made-up rows, against brute force."""

import hashlib
import heapq
import os
import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tidewater.llm.sequence_exchange import exchange, first_places, full_sequences
from tidewater.llm.token_alignment import BYTE_FILE, PIECE_FILE, link_figures, token_groups, two_tokenizers
from tidewater.llm.tokens import default_tokenizer, encoder
from tidewater.llm.turn_repair import cheapest_edits, conversation_edits, repair_report, repaired_turns

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]


# Token alignment

def plain_groups(text):
    """Ids by both tokenizers in groups, with the overlapping pairs, from whole texts."""
    own = two_tokenizers(*FILES)
    ids = own.bytewise.encode(" " + (text or ""), add_special_tokens=False).ids, own.pieces.encode(text or "")
    parts = [[table[i] for i in side] for table, side in zip((own.bytes_a, own.bytes_b), ids)]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return "", [], 0, 0, 0
    ends = [list(accumulate(map(len, p))) for p in parts]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side in (0, 1):
        for i, end in zip(ids[side], ends[side]):
            groups[bisect_left(cuts, end)][side].append(i)
    links = [(ids[0][bisect_left(ends[0], e)], ids[1][bisect_left(ends[1], e)]) for e in sorted({*ends[0], *ends[1]})]
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links, *map(len, ids), len(cuts)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(6)
    parts = ["a", "b", "the ", " ", "  ", "\n", "\r", "\t", "'s", "12", ".", "é", "中文", "　", "\xa0", "😀", "<s>", "<|endoftext|>", "reading "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    return [None, "", " ", "word", "word", "▁", "x" * 3000, "ab " * 4000, "中" * 500, *texts]


def test_groups_and_link_counts_equal_brute_force(spark, odd_texts):
    docs = spark.createDataFrame([(i % 200 or None, t, 1) for i, t in enumerate(odd_texts)], "doc_id long, text string, links int")
    found = link_figures(token_groups(docs, *FILES)).collect()
    plain = [plain_groups(t) for t in odd_texts]
    counts = Counter(pair for _, links, *_ in plain for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = [(i % 200 or None, a, b, n, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
            for i, (groups, links, a, b, n) in enumerate(plain)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_rare_pairs_are_joined(spark, odd_texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    groups = token_groups(docs, *FILES)
    whole = sorted(map(tuple, link_figures(groups).collect()))
    monkeypatch.setattr("tidewater.llm.token_alignment.COMMON", 5)
    assert sorted(map(tuple, link_figures(groups).collect())) == whole
    assert link_figures(token_groups(docs.limit(0), *FILES)).count() == 0


# Conversation repair

def shortest_edits(roles, faults):
    """Least cost and letters by trying edits in the order of their cost, then of their letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, said = heapq.heappop(queue)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, edits
        if (i, said[-1:]) in seen:
            continue
        seen.add((i, said[-1:]))
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(roles):
            steps.append((2, "D", i + 1, ""))
            if faults[i] not in "bd":
                more = 5 * (faults[i] == "t")
                steps += [(more, "K", i + 1, roles[i]), (more + 1, "R", i + 1, "u"), (more + 1, "R", i + 1, "a")]
        for c, edit, to, role in steps:
            if re.fullmatch("s?(ua)*u?", said + role):
                heapq.heappush(queue, (cost + c, edits + edit, to, said + role))


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(7)
    for _ in range(3000):
        n = rng.randint(0, 9)
        roles, faults = "".join(rng.choices("suuaa?", k=n)), "".join(rng.choices("----bdt", k=n))
        assert cheapest_edits(roles, faults) == shortest_edits(roles, faults)


def test_repair_of_odd_conversations(spark):
    # Made-up chat turns with deliberate faults.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (2, 0, "user", "One."), (2, 1, "user", "One."),
             (2, 3, "user", "Two."), (3, 0, "assistant", "cut off"), (4, None, None, None), (4, 5, "user", " \n"), (None, 1, "user", "Who?"),
             (None, 1, "assistant", "Me.\t"), *[(5, k // 2, "user assistant".split()[k % 2], f"Line {k % 1000}.") for k in range(6000)]]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, copies int")
    edits = {r.conv_id: tuple(r)[1:] for r in conversation_edits(df).collect()}
    assert edits[1] == (0, 0, 0, 0, 0, "KKK") and edits[2] == (0, 1, 0, 2, 3, "KDR")
    assert edits[3] == (0, 0, 1, 0, 2, "D") and edits[4] == (2, 0, 0, 1, 4, "DD") and edits[None][4:] == (2, "RR")
    assert edits[5][:3] == (0, 5000, 0) and len(edits[5][5]) == 6000
    asked = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 5, 9, None)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(df, asked).collect()}
    texts = {1: "system:Be brief.\nuser:Hello?\nassistant:Yes.", 2: "user:One.\nassistant:Two.", 3: "", 9: "", None: "user:Me.\t\nassistant:Who?"}
    for conv, text in texts.items():
        assert report[conv].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest(), conv
    assert report[2].gaps == 1 and report[4].gaps == 0 and report[9].audit == "" and len(report) == 7
    kept = [r for r in repaired_turns(df, conversation_edits(df)).collect() if r.conv_id == 5 and r.edit != "D"]
    assert [r.role for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert repair_report(df.limit(0), asked.limit(0)).count() == 0


# Sequence exchange

def test_exchanges_save_sequences():
    """Lengths of which several fit in a sequence need one more than their sum does, at most."""
    saved = 0
    for seed in range(40):
        lengths = np.random.default_rng(seed).integers(1, 60 if seed % 2 else 100, 300)
        place, used = first_places(lengths.tolist(), 100)
        after = exchange(lengths, place, used, 100)
        left, least = len(np.unique(after)), -(-lengths.sum() // 100)
        assert np.bincount(after, lengths).max() <= 100 and least <= left <= used
        assert left <= least + 1 or not seed % 2
        saved += used - left
    assert saved > 40


def test_one_for_two_saves_a_sequence(monkeypatch):
    """Moves and exchanges of one for one alone leave four sequences here, as the second half shows."""
    lengths = np.array([9, 2, 2, 2, 5, 3, 6])
    place, used = first_places(lengths.tolist(), 10)
    assert used == 4 and len(np.unique(exchange(lengths, place, used, 10))) == 3
    monkeypatch.setattr("tidewater.llm.sequence_exchange._pairs", lambda *_: np.zeros((2, 0), np.int64))
    assert len(np.unique(exchange(lengths, place, used, 10))) == 4


def test_every_token_has_one_place(spark, odd_texts, monkeypatch):
    monkeypatch.setattr("tidewater.llm.sequence_exchange.PACKER_TOKENS", 2000)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    rows = full_sequences(docs, default_tokenizer(), window=64).collect()
    ids, full = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(ids.setdefault(r.doc_id, [])) == 64 * r.piece and len(own) == r.length
        ids[r.doc_id] += own
        full.setdefault(r.sequence_id, []).append((r.offset, r.length))
    plain = encoder(default_tokenizer()).tokenizer
    assert ids == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(odd_texts)}
    for pieces in full.values():
        ends = list(accumulate((n for _, n in sorted(pieces)), initial=0))
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert full_sequences(docs.limit(0), default_tokenizer()).count() == 0
