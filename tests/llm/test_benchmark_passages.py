"""Benchmark passages against a search of all windows that a shared shingle aligns; texts are made up for the test."""

import random
from collections import Counter

import pytest
import regex

from txscore.llm.decontaminate import benchmark_passages


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def best_windows(docs, items):
    found = {}
    for doc_id, text in docs:
        words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        for item_id, passage in items:
            wanted = regex.findall(r"[\p{L}\p{N}]+", (passage or "").lower())
            mine = shingles(wanted)
            places = lambda line: [(tuple(line[i : i + 5]), i) for i in range(len(line) - 4)]
            for at in {p - q for x, p in places(words) for y, q in places(wanted) if x == y}:
                window = shingles(words[max(0, at) : at + len(wanted)])
                both = (window & mine).total()
                if both and (similarity := both / (window | mine).total()) >= 0.8:
                    place = (similarity, -max(0, at))
                    found[doc_id, item_id] = max(place, found.get((doc_id, item_id), place))
    return {pair: (-start, similarity) for pair, (similarity, start) in found.items()}


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    prose = lambda n: [draw.choice(["red", "blue", "green", "one", "two", "three", "sea", "sky", "été", "7"]) + str(draw.randint(0, 30)) for _ in range(n)]
    items = [(i, " ".join(prose(draw.choice([8, 40, 90])))) for i in range(12)]
    items += [(12, items[3][1] + " again"), (13, "a b c a b c a b c a b c"), (14, "too short"), (15, None)]
    docs = [(0, None), (1, ""), (2, "a b c a b c a b c"), (3, "A, b; c. " * 5)]
    for i in range(100):
        passage = items[draw.randrange(13)][1].split()
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            passage[draw.randrange(len(passage))] = "edited"
        docs.append((10 + i, " ".join(prose(draw.randint(0, 30)) + passage[draw.choice([0, 0, 3]) :] + prose(draw.randint(0, 30)))))
    return docs, items


def test_passages_equal_a_search_of_all_windows(spark, tables):
    docs, items = tables
    want = best_windows(docs, items)
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = lambda radius: {(r.doc_id, r.item_id): (r.start_word, pytest.approx(r.similarity)) for r in benchmark_passages(*frames, radius=radius).collect()}
    assert len(want) >= 30 and found(63) == want
    usual = found(18)
    assert usual.keys() <= want.keys() and len(usual) >= 0.95 * len(want)
