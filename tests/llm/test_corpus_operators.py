"""Corpus operators against plain Python on small rows.

All texts, pages and credentials are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row
from tokenizers import Tokenizer

from corpus_pipeline import drop_benchmark_text
from txscore.llm.common import connected_components
from txscore.llm.decontaminate import benchmark_passages
from txscore.llm.licenses import align, scan_licenses
from txscore.llm.mixing import mix_sources, mixed_documents
from txscore.llm.notices import MARKS, full_text
from txscore.llm.quality import fit_quality, score_quality
from txscore.llm.rans import Coder, frequency_table
from txscore.llm.repeats import remove_repeats
from txscore.llm.secrets import scan_secrets
from txscore.llm.simhash import drop_near_duplicates, near_duplicates
from txscore.llm.tokens import frequent_pieces, read_tokens, write_tokens
from txscore.llm.vectors import near_vectors
from txscore.llm.warc import read_warc, write_warc

DOCS = "doc_id bigint, text string, source string, n_chars bigint, score string, size bigint"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "nel", "us", "é", "ko"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def odd_texts():
    """Copies, near copies, shared passages, empty, null and very long texts."""
    shared, copy = prose(1, 60), prose(2, 200)
    texts = [copy, copy, copy + " more", None, "", " \n", "one", prose(3, 20_000), prose(4, 50) + " " + shared + " " + prose(5, 30), shared, "x " + shared + " <|endoftext|> y\0z", "a" * 400, "a" * 250 + "b" * 150]
    return texts + [prose(10 + i, 40) for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, 1, "clash", 5) for i, t in enumerate(odd_texts())], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 300), (5, 5), (None, 1)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {300: 300, 500: 300}


def test_mix_reaches_targets(spark, none):
    rows = [(i, None, None if i % 5 == 4 else f"s{i % 5}", 1, "x", 10 + i % 50 * (1 + 20 * (i % 5 == 0))) for i in range(1000)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    want, weight = {}, dict(zip(["s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2]))
    open_, left = set(weight), 1.5 * sum(sizes.values())
    while open_:  # share by weight, cap at twice the size, share the rest again
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if over else unit * weight[s] for s in over or open_}
        left -= sum(want[s] for s in over)
        open_ -= over or open_
    for s in weight:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 16
    assert sorted((r.doc_id, r.taken) for r in mix) == sorted((r.doc_id, r.taken) for r in mix_sources(docs.repartition(7)).collect())
    assert mix_sources(none).count() == 0


def test_mixed_documents_hold_the_taken_words(spark):
    docs = spark.createDataFrame([(i, " a\tb  c " * (i + 1), "s", 1) for i in range(9)], "doc_id bigint, text string, source string, n_chars bigint")
    mix = mix_sources(docs.selectExpr("*", "3 * (doc_id + 1) size"), share=1.3)
    words = {}
    for r in mixed_documents(mix, docs.columns).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mix.collect() if r.taken}


def test_rans_round_trip_from_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(0, 60_000).astype(np.uint32)
    coder = Coder(*frequency_table(ids))
    words, states, before = coder.encode(ids, 64, 100)
    for first in (0, 3, len(before) - 1):
        assert (coder.decode(words, states, before, len(ids), 100, first) == ids[first * 6400 :]).all()


def test_tokens_round_trip(spark, docs, none, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(docs, str(tmp_path / "t"), path, 1)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in read_tokens(spark, str(tmp_path / "t")).collect()}
    for i, text in enumerate(odd_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i].start, got[i].n_tokens, bytes(got[i].ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_tokens(none, str(tmp_path / "none"), path, 1)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_quality_on_held_out_texts(spark, docs, none):
    good = [(i, prose(i, 80), 1) for i in range(300)]
    bad = [(1000 + i, prose(2000 + i, 80).replace(" ", "*** "), 0) for i in range(300)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    model = fit_quality(rows, rows.where("doc_id % 3 != 1"))
    scored = score_quality(rows, model, ("doc_id", "quality")).where("doc_id % 3 = 1").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    assert score_quality(none, model).count() == 0
    assert fit_quality(rows, rows.where("quality = 1")) == 1.0 and fit_quality(none, rows.limit(0)) == 0.5


def test_licence_notices(spark, none):
    text = "é Licensed under the APACHE license,\nversion 2.0. Then: released under the MIT License; released under the MIT License. The license of apache."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "under the license")], "doc_id bigint, text string")
    got = [(r.doc_id, r.license, text[r.start : r.end][:8]) for r in scan_licenses(docs).orderBy("start").collect()]
    assert got == [(1, "Apache-2.0", "Licensed"), (1, "MIT", "released"), (1, "MIT", "released")]
    assert align("a x b c a".split(), "a b y c a".split()) == [(0, 0), (2, 1), (3, 3), (4, 4)]
    assert scan_licenses(none).count() == 0


def licences(spark, texts):
    """The licences found in each text, in order."""
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("start").collect()
    return [[r.license for r in found if r.doc_id == i] for i in range(len(texts))]


def test_neighbouring_licences_are_told_apart(spark):
    texts = {
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        "Licensed under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-ND 3.0": ["CC-BY-NC-ND-3.0"],
        "Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "Creative Commons Attribution-NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
        "Creative Commons Attribution Non-Commercial Share Alike 3.0 Unported Licence": ["CC-BY-NC-SA-3.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Released under the BSD License": [],
        "Released under the 2-Clause BSD License": ["BSD-2-Clause"],
        "Released under the MIT No Attribution License": ["MIT-0"],
    }
    assert dict(zip(texts, licences(spark, texts))) == texts


def test_names_where_a_text_names_its_licence(spark):
    texts = {
        "Licensed under the MIT license or the Apache License, Version 2.0": ["MIT", "Apache-2.0"],
        "Licensed under either of\n * Apache License, Version 2.0, (LICENSE-APACHE or http://www.apache.org/)\n * MIT license (LICENSE-MIT)\nat your option.": ["Apache-2.0", "MIT"],
        "Licensed under MIT, BSD-3-Clause or GPLv2+": ["MIT", "BSD-3-Clause", "GPL-2.0-or-later"],
        "License: MIT": ["MIT"],
        'license = "Apache-2.0"': ["Apache-2.0"],
        "License: GPL-2.0 or MIT": ["GPL-2.0", "MIT"],
        "MIT License\n\nCopyright 2020 Someone": ["MIT"],
        "# The MIT License (MIT)\n": ["MIT"],
        "All code here is under GPLv3.": ["GPL-3.0"],
        "All code here is under GPLv3 or later.": ["GPL-3.0-or-later"],
        "It is yours under the terms of the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "She studied under MIT professors, at MIT and in Rome.": [],
        "The MIT License is shorter than the Apache License 2.0 by far.": [],
        "License: BSD": [],
        "License: see below": [],
    }
    assert dict(zip(texts, licences(spark, texts))) == texts


def test_alignment_meets_all_words_that_both_texts_hold_once():
    """Where every word is unique, the pairs are a longest common subsequence."""
    draw = random.Random(3)
    for _ in range(300):
        a, b = (draw.sample("abcdefghijkl", draw.randint(0, 12)) for _ in range(2))
        longest = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1, j + 1] = longest[i, j] + 1 if x == y else max(longest[i, j + 1], longest[i + 1, j])
        pairs = align(a, b)
        assert len(pairs) == longest[-1, -1] and all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_common_notices_and_full_texts(spark):
    mit = """# Copyright 2019 Someone
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
# documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
# rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
# persons to whom the Software is furnished to do so, subject to the following conditions:
"""
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2, or (at your option) any later version."
    isc = full_text("ISC").replace("THE AUTHOR", "SOMEONE ELSE").replace("and/or", "and")
    bsd = full_text("BSD-3-Clause").replace("the copyright holder nor", "Example University nor").replace("Redistributions", "* Redistributions")
    texts = {
        mit: ["MIT"],
        gnu: ["GPL-2.0-or-later"],
        isc: ["ISC"],
        bsd: ["BSD-3-Clause"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": ["GPL-2.0-only", "MIT"],
        "See https://creativecommons.org/licenses/by-sa/4.0/ for the terms.": ["CC-BY-SA-4.0"],
        "Permission is hereby granted to park here, free of charge, subject to the following conditions.": [],
    }
    assert dict(zip(texts, licences(spark, texts))) == texts
    assert licences(spark, [f"intro\n{full_text(spdx)}\nend" for spdx in MARKS]) == [[spdx] for spdx in MARKS]


def test_archive_round_trip(spark, tmp_path):
    big, odd = "é" * 600, "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 50 + "\r\n"
    rows = [(1, "u", big), (2, "u\r\nv", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", odd), (None, "u", "no id")]
    archive = write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in read_warc(spark, str(tmp_path / "w"), archive).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        original = 3 if page in (1, 2) else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to, r.record_type) == (len(data), hashlib.sha1(data).hexdigest(), original, "revisit" if original else "response")
        assert original or bytes(r.payload) == data


def test_benchmark_passages(spark, docs, none):
    items = spark.createDataFrame([(1, prose(1, 60)), (2, prose(99, 60)), (3, None), (4, "too short")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, items).collect()} == {(8, 1), (9, 1), (10, 1)}
    edited = spark.createDataFrame([(1, "intro " + prose(1, 60).upper().rsplit(" ", 2)[0] + " changed, end")], "doc_id bigint, text string")
    assert [r.item_id for r in benchmark_passages(edited, items).collect()] == [1]
    assert benchmark_passages(none, items).count() == 0 and benchmark_passages(docs, items.limit(0)).count() == 0


def test_benchmark_text_is_dropped_whatever_its_id(spark, tmp_path):
    spark.createDataFrame([(1, prose(1, 60))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "a " + prose(1, 60)), (None, prose(2, 60)), (7, prose(1, 60) + " b"), (7, prose(3, 60)), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {(r.doc_id, r.text) for r in drop_benchmark_text(spark, docs, str(tmp_path)).collect()}
    assert kept == {(None, prose(2, 60)), (7, prose(3, 60)), (8, None)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups(spark, docs, none):
    fps = [plain_fingerprint(t) for t in odd_texts()]
    group = list(range(len(fps)))
    for _ in fps:
        group = [min(group[j] for j in range(len(fps)) if (fps[i] ^ fps[j]).bit_count() <= 3) for i in range(len(fps))]
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (fps[i], group[i]) for i in range(len(fps))}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs.union(docs)).collect()) == sorted(set(group))
    assert near_duplicates(none).count() == 0


def test_unrelated_texts_with_one_id_all_stay(spark):
    a, b, c = prose(1, 300), prose(2, 300), prose(3, 300)
    rows = [(1, a), (2, a), (2, b), (2, b), (2, c), (3, c), (None, b), (None, prose(4, 300)), (None, prose(4, 300)), (None, prose(5, 300))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(1, a), (2, b), (2, c), (None, prose(4, 300)), (None, prose(5, 300))]
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in want)


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [v.tolist() for v in np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.15, base[:5] * 3, base[:5]])]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")).collect()}
    x = np.array(rows[:90])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    group = np.arange(90)
    for _ in range(90):
        group = np.array([group[near[i]].min() for i in range(90)])
    assert got == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(90)} | {i: (0, i) for i in range(90, len(rows))}


def test_repeated_bytes_are_removed(spark, docs, none):
    seen, got = set(), {r.doc_id: r for r in remove_repeats(docs).collect()}
    for i, text in enumerate(odd_texts()):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(data[at : at + 100])
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~covered].tobytes()
        assert len(got[i].spans) == int((np.diff(covered.astype(int), prepend=0) == 1).sum())
    assert remove_repeats(none).count() == 0


def test_texts_under_one_id_keep_their_own_bytes(spark):
    shared = prose(1, 60)
    rows = [(3, prose(2, 90)), (3, "a " + shared), (3, "a " + shared), (5, shared + prose(3, 90)), (5, prose(4, 150)), (5, shared[:150]), (None, shared), (1, prose(5, 40))]
    left = {(r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    seen, want = set(), set()
    for i, text in sorted(set(rows[:6] + rows[7:]), key=lambda r: (r[0], hashlib.sha256(r[1].encode()).digest())):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        want.add((i, len(data), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert left == want | {(None, len(shared.encode()), shared.encode())}


def test_secret_ledger_scans_new_contents_only(spark, none, tmp_path):
    key = "é API_key: 'abc123xyz' AKIA" + "Z" * 16 + " " + "0f" * 12 + " token=short"[:10]
    rows = spark.createDataFrame([(1, key), (2, key), (3, None), (4, "token: token: abcdefgh")], "doc_id bigint, text string")
    ledger = str(tmp_path / "ledger")
    kinds = lambda df: {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in df.collect()}
    want = {1: [("assign", 2), ("access", 23), ("hex", 44)], 3: [], 4: []}
    assert kinds(scan_secrets(rows, ledger)) == want | {2: want[1]}
    held = spark.read.parquet(ledger).count()
    more = rows.union(spark.createDataFrame([(5, "new text")], "doc_id bigint, text string"))
    assert kinds(scan_secrets(more, ledger)) == want | {2: want[1], 5: []}
    assert (held, spark.read.parquet(ledger).count()) == (3, 4)
    assert scan_secrets(none, ledger).count() == 0



def test_near_vectors_over_many_blocks(spark, monkeypatch):
    """Groups that lie in several blocks are found in full, whatever the grid order."""
    from txscore.llm import vectors

    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    x = (centres[rng.integers(0, 60, 400)] + rng.normal(size=(400, 32)) * rng.choice([0.05, 0.2, 0.5], (400, 1))).astype(np.float32)
    x[390:] = x[:10]
    unit = x.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(len(x))
    while not np.array_equal(new := np.where(near, component, len(x)).min(axis=1), component):
        component = new
    expected = {i: (int(near[i].sum()) - 1, int(component[i])) for i in range(len(x))}
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id bigint, embedding array<float>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()} == expected


def test_frequent_pieces_stay_packed(spark):
    """Hundreds of thousands of pieces reach the driver as columns, not as an object for each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    texts = spark.createDataFrame([("plain words plain words",), (None,)], "text string")
    pieces = frequent_pieces(texts, tokenizer_json)
    assert sorted(pieces["piece"].to_pylist()) == [b"plain", b"words"]
    assert pieces.nbytes < 200 and all(len(ids) % 4 == 0 for ids in pieces["ids"].to_pylist())
