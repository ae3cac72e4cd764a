"""Licence notices in texts, by patience alignment with notice templates.

A text and a template are anchored on the words that both hold exactly once.
The longest run of anchors in the same order is kept, and the gaps between
them are aligned in the same way. The share of the template's words that find
a partner is its coverage. The words that name a licence, its version or its
variant must all find one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from txscore.llm.notices import Notice, known_notices

# Numbers are read whole. Some names are written as one word or as two.
WORD = re.compile(r"\d+(?:\.\d+)*\+?|non[-\s]?commercial|share[-\s]?alike|no[-\s]?deriv[a-z]*|[^\W\d_]+", re.IGNORECASE)
SAME = {"v": "version", "licence": "license", "licenced": "licensed"} | dict.fromkeys(["released", "distributed", "available", "published", "provided"], "licensed")
# Words that name a licence or tell it from its neighbours, besides numbers.
TELLING = frozenset(
    """apache artistic boost bsd eclipse epl expat isc mit mozilla mpl unlicense zlib
    gnu general lesser library affero gpl lgpl agpl gplv lgplv agplv later
    cc creative creativecommons zero attribution noncommercial nc sharealike sa noderiv nd
    modified new revised simplified""".split()
)
# Those of them that any text may hold.
EVERYDAY = frozenset("artistic attribution creative general later library modified nc nd new revised sa simplified".split())
# An SPDX tag with its expression; what follows WITH is an exception, not a licence.
TAG_ID = r"\(*[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?\)*"
TAG = re.compile(rf"SPDX-License-Identifier:\s*({TAG_ID}(?:[ \t]+(?-i:AND|OR|WITH)[ \t]+{TAG_ID})*)", re.IGNORECASE)
TAG_PART = re.compile(r"(WITH[ \t]+)?([^\s()]+)")
# Where a text names its licence: after a label or "under", alone in a line, or beside another notice.
LABEL = re.compile(r"\blicen[cs]e[\"']?\s*[:=]\s*[\"'(]*(?:the\s+)?$", re.IGNORECASE)
UNDER = re.compile(r"\bunder\s+(?:(?:either|both|the|an?|terms|conditions|of)\s+)*(?:[*-]\s+)?$", re.IGNORECASE)
LINE_START = re.compile(r"(?:^|\n)[^\w\n]*(?:the\s+)?$", re.IGNORECASE)
LINE_END = re.compile(r"\s*(?:\(\w+\)\s*)?[^\w\n]*(?:\n|$)")
BESIDE = re.compile(
    r"\s*(?:licen[cs]e\b)?(?:,?\s*\([^()]*\))?(?:,|,?\s*\b(?:and/or|and|or)\b|\s*/|\s*\n\s*[*-])\s*(?:(?:the|an?|under|of|terms|[*-])\s+)*",
    re.IGNORECASE,
)
# Characters before a name that can hold such a lead, and between two names.
LEAD, BETWEEN = 60, 300


@lru_cache(1 << 16)
def word_form(word: str) -> str:
    """What a word is compared by: 2.0 is 2, and "Non-Commercial" is "noncommercial"."""
    word = word.lower()
    if word[0].isdigit():
        return re.sub(r"(\.0+)+(?=\+?$)", "", word)
    if word.startswith("no") and "deriv" in word:
        return "noderiv"
    return SAME.get(word) or re.sub(r"[-\s]", "", word)


def telling(word: str) -> bool:
    return word in TELLING or word[0].isdigit()


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending in both lists."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if in_text[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(template[c:d], c) if in_template[w] == 1 and w in place]
        if not anchors:
            continue
        # Longest increasing subsequence: the lowest end of a run of each length, with links back.
        ends, runs, back = [], [], {}
        for k, (i, _) in enumerate(anchors):
            n = bisect_left(ends, i)
            ends[n:n + 1], runs[n:n + 1] = [i], [k]
            back[k] = runs[n - 1] if n else None
        k, chain = runs[-1], []
        while k is not None:
            chain.append(anchors[k])
            k = back[k]
        chain.reverse()
        pairs += chain
        for (i, j), (k, m) in zip([(a - 1, c - 1), *chain], [*chain, (b, d)]):
            todo.append((i + 1, k, j + 1, m))
    return sorted(pairs)


class Template:
    """A notice ready for comparison."""

    def __init__(self, notice: Notice):
        self.name, self.words = notice.license, [word_form(w) for w in WORD.findall(notice.text)]
        self.counts, self.bare = Counter(self.words), notice.bare
        self.needed = {i for i, w in enumerate(self.words) if telling(w)}
        if notice.marks:
            phrases = [[word_form(w) for w in WORD.findall(mark)] for mark in notice.marks]
            starts = [next(i for i in range(len(self.words)) if self.words[i : i + len(p)] == p) for p in phrases]
            self.needed = {i for start, p in zip(starts, phrases) for i in range(start, start + len(p))}
        # Where no other telling word may come in: inside a marked phrase, or anywhere in a short notice.
        self.closed = [not notice.marks or {i, i + 1} <= self.needed for i in range(len(self.words))]
        # One needed word that texts spell in one way only.
        plain = [self.words[i] for i in self.needed if self.words[i].isalpha() and self.words[i] not in {*SAME.values(), "noncommercial", "sharealike", "noderiv"}]
        self.sign = max(plain, key=lambda w: (w not in EVERYDAY, len(w), w))

    def fits(self, text: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether all words that tell this licence from others have partners, with no other such word among them."""
        if not self.needed <= {j for _, j in pairs}:
            return False
        return not any(any(self.closed[j:m]) and any(map(telling, text[i + 1 : k])) for (i, j), (k, m) in zip(pairs, pairs[1:]) if k > i + 1)


def tagged(text: str) -> list[tuple[str, int, int, float]]:
    """The licences that SPDX tags name, each at its own place."""
    parts = [(m.start(1), p) for m in TAG.finditer(text) for p in TAG_PART.finditer(m.group(1))]
    return [(p.group(2), at + p.start(2), at + p.end(2), 1.0) for at, p in parts if not p.group(1) and p.group(2) not in ("AND", "OR")]


def names_licence(text: str, start: int, end: int, before: int | None) -> bool:
    """Whether a bare name from ``start`` to ``end`` stands where a text names its
    licence. ``before`` is where the last notice before it ends."""
    lead = text[max(0, start - LEAD) : start]
    if LABEL.search(lead) or before is not None and start - before < BETWEEN and BESIDE.fullmatch(text, before, start):
        return True
    # MIT and ISC alone can mean something else there.
    return end - start > 3 and bool(UNDER.search(lead) or LINE_START.search(lead) and LINE_END.match(text, end))


def without_overlaps(taken: list[tuple[str, int, int, float]], found: dict[tuple[int, int, str], tuple[int, float, int]]) -> list[tuple[str, int, int, float]]:
    """``taken`` with what was ``found`` in free places, the best first, by place."""
    taken = sorted(taken, key=lambda x: x[1])
    for (start, end, name), (_, coverage, _) in sorted(found.items(), key=lambda x: ([-v for v in x[1]], x[0])):
        place = bisect_left(taken, end, key=lambda x: x[1])
        if not place or taken[place - 1][2] <= start:
            taken.insert(place, (name, start, end, coverage))
    return taken


def find_notices(text: str, templates: dict[str, list[Template]], least: float) -> list[tuple[str, int, int, float]]:
    """``name, start, end, coverage`` of the notices in a text. Where several
    templates fit one place the one with most telling words counts, then the
    best covered one, then the longer one. ``templates`` are listed by sign."""
    lower = text.lower()
    likely = [t for sign, listed in templates.items() if sign in lower and re.search(rf"(?<![^\W\d_]){sign}(?![^\W\d_])", lower) for t in listed]
    taken = tagged(text) if "spdx-license-identifier" in lower else []
    if not likely:
        return taken
    spots = [(m.start(), m.end()) for m in WORD.finditer(text)]
    words = [word_form(text[a:b]) for a, b in spots]
    places = defaultdict(list)
    for at, word in enumerate(words):
        places[word].append(at)
    found, bare = {}, {}
    for t in likely:
        if any(t.words[i] not in places for i in t.needed):
            continue
        i = min(t.needed, key=lambda i: (len(places[t.words[i]]), i))
        for at in places[t.words[i]]:
            for slack in (0,) if t.bare else (0, len(t.words) // 4 + 1):
                first = max(0, at - i - slack)
                window = words[first : max(0, at - i + len(t.words) + slack)]
                if (Counter(window) & t.counts).total() < least * len(t.words):
                    continue
                pairs = align(window, t.words)
                coverage = len(pairs) / len(t.words)
                if coverage >= (1 if t.bare else least) and t.fits(window, pairs):
                    key = (spots[first + pairs[0][0]][0], spots[first + pairs[-1][0]][1], t.name)
                    fits = bare if t.bare else found
                    fits[key] = max(fits.get(key, (0, 0, 0)), (len(t.needed), coverage, len(t.words)))
    taken = without_overlaps(taken, found)
    for name, start, end, coverage in without_overlaps(taken, bare):
        place = bisect_left(taken, start, key=lambda x: x[1])
        if taken[place : place + 1] != [(name, start, end, coverage)] and names_licence(text, start, end, taken[place - 1][2] if place else None):
            taken.insert(place, (name, start, end, coverage))
    return taken


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, start, end, coverage`` for every notice in the whole
    texts of ``docs(doc_id, text, ...)``, places in code points. ``notices``
    defaults to all known ones.

    A notice counts if enough of its words are there, among them all that tell
    its licence from others. A name alone counts after "License:" or "under", as
    a line of its own and beside another notice ("MIT or Apache 2.0"). A name
    without a version or variant that settles the licence, such as "the BSD
    License", gives nothing.

    Letter case, marks and line breaks don't matter. Null and empty texts hold
    no notice. Repeated rows each give their notices. An empty table gives an
    empty result.
    """

    notices = known_notices() if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = defaultdict(list)
        for notice in notices:
            template = Template(notice)
            templates[template.sign].append(template)
        for batch in batches:
            rows = [(i, *n) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for n in find_notices(text.as_py() or "", templates, least_coverage)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "start", "end", "coverage"])

    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return texts.mapInArrow(run, "doc_id bigint, license string, start bigint, end bigint, coverage double")
