"""Exact copies, importance draws and repaired conversations against plain Python.

All texts and chat turns are made up for the tests.
"""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from txscore.llm import conversations, copies, importance
from txscore.llm.conversations import cheapest_edits, conversation_digests, edits, repair_conversations
from txscore.llm.copies import compare_chains, find_copies, grow_directory
from txscore.llm.importance import draw_like_target, key_at, text_buckets

DOCS = "doc_id bigint, text string, weight string, row string, key string"


def made_up_docs():
    draw = random.Random(3)
    words = ["alpha", "Beta", "gamma", "DELTA", "é", "10", "x-y"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += ["the same copy"] * 120 + [None, "", "", " ", "the same copy ", "Gamma " * 30_000]
    return list(enumerate(texts)) + [(7, texts[7]), (8, "reused id"), (None, "the same copy"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in made_up_docs()], DOCS)


def test_directory_splits_overfull_buckets_only():
    sizes = np.array([1, 1, 1, 1, 90, 1, 1, 1])
    assert grow_directory(sizes, 100).tolist() == [0]
    assert grow_directory(sizes, 10).tolist() == [0, 0, 0, 0, 4, 5, 6, 6]


@pytest.mark.parametrize("bucket_bytes", [1 << 26, 20_000])
def test_copies_equal_grouping_by_text(docs, bucket_bytes):
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in find_copies(docs, bucket_bytes).collect())
    groups = {}
    for i, t in made_up_docs():
        groups.setdefault(t or "", []).append(i)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    assert got == Counter((i, largest(groups[t or ""]), len(groups[t or ""]), digest(t or "")) for i, t in made_up_docs())


def test_one_row_of_each_group_of_copies_is_kept(docs):
    kept = [r for r in find_copies(docs, 20_000).collect() if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({t or "" for _, t in made_up_docs()})


def test_texts_with_one_hash_are_told_apart(spark):
    rows = spark.createDataFrame([(0, 5, 9, "a"), (1, 5, 8, "b"), (2, 5, 7, "a"), (3, 6, 6, "a")], "row bigint, key bigint, doc_id bigint, text string")
    assert [r["first"] for r in compare_chains(rows.coalesce(1)).orderBy("row").collect()] == [0, 1, 0, 3]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (2, 100_000)])
def test_draw_equals_sorting_all_scores(spark, docs, monkeypatch, longest, buckets):
    monkeypatch.setattr(importance, "LAST_KEYS", 3)
    target = ["gamma delta gamma", None, "10 é"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_like_target(docs, table, longest=longest, buckets=buckets).collect()
    found = [(i, *features(t, longest, buckets)) for i, t in made_up_docs()]
    source, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t, longest, buckets)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in source}
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == Counter(rows)
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(able) // 10 + 1))
    assert [(r.doc_id, r.score) for r in ranked] == [(r[0], r[4]) for r in able[: len(able) // 10]]


def test_runs_of_words_across_pieces_of_a_text(monkeypatch):
    text = b"a b c d e f g a b c d " * 3
    want = text_buckets(text, importance.Buckets(1 << 30), 3)
    for size in (1, 2, 5):
        monkeypatch.setattr(importance, "WORDS_AT_ONCE", size)
        got = text_buckets(text, importance.Buckets(1 << 30), 3)
        assert got[0] == want[0] and sorted(got[1]) == sorted(want[1])


def test_every_place_of_a_selection(spark, monkeypatch):
    monkeypatch.setattr(importance, "LAST_KEYS", 1)
    draw = random.Random(5)
    keys = [(draw.randint(0, 3), draw.randint(0, 3), i) for i in range(40)]
    table = spark.createDataFrame(keys, "neg bigint, id bigint, row bigint")
    for k in (1, 2, 17, 39, 40):
        assert key_at(table, k) == sorted(keys)[k - 1]


def test_nothing_to_draw_or_compare(spark, docs):
    none = docs.limit(0)
    assert draw_like_target(none, none.select("text")).count() == 0
    assert find_copies(none).count() == 0
    few = draw_like_target(docs.where("doc_id = 0"), none.select("text")).collect()
    assert [r["rank"] for r in few] == [None]


def search(initials, faults):
    """The cheapest edits, the first in the order of their letters, by trying costs in turn."""
    queue, seen = [(0, "", 0, conversations.START)], set()
    while queue:
        cost, letters, at, state = heapq.heappop(queue)
        if at == len(initials) and state in conversations.COMPLETE:
            return cost, letters
        if (at, state) not in seen:
            seen.add((at, state))
            for letter, more, read, to in edits(state, initials[at : at + 1], faults[at : at + 1]):
                heapq.heappush(queue, (cost + more, letters + letter, at + read, to))


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(1)
    for length in [*range(12)] * 60 + [150]:
        initials, faults = ("".join(draw.choice(x) for _ in range(length)) for x in ("suaux ", "    tbd"))
        cost, letters = cheapest_edits(initials, faults)
        assert (cost, "".join(letters)) == search(initials, faults), (initials, faults)


TURNS = "conv_id bigint, turn bigint, role string, text string, at string, cost string"
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"),
    (3, None, None, None), (3, 5, "tool", "Found it."),
    (None, 1, "assistant", "Yes."),
    (4, 1, "user", " \n"),
]


def test_repaired_turns_and_their_digests(spark):
    report, turns = repair_conversations(spark.createDataFrame([(*c, "clash", "clash") for c in CHATS], TURNS))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
    }
    lines = {}
    for r in turns.orderBy("at", "part").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be brief.", "user:Hi!", "assistant:Hello."], 2: ["user:Why?", "assistant:Because"], None: ["user:", "assistant:Yes."]}
    digests = {r.conv_id: r.digest for r in conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_a_conversation_in_several_pieces_and_an_empty_table(spark):
    chat = [(1, i, "user" if i % 2 else "assistant", f"Turn {i % 90}.", "", "") for i in range(400)]
    report, turns = repair_conversations(spark.createDataFrame(chat, TURNS))
    row = report.first()
    assert row.duplicate == 310 and row.audit == search("au" * 200, " " * 90 + "d" * 310)[1]
    assert turns.count() == len(row.audit.replace("D", ""))
    report, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0
