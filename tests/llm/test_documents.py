"""Corpus operators on a small made-up corpus, against direct computations."""

import re
import zlib
from collections import defaultdict

import numpy as np

from seabound.llm.license_scan import scan_licenses
from seabound.llm.line_dedup import LineRuns, drop_repeated_lines
from seabound.llm.mixture import mix, repeated, water_fill
from seabound.llm.near_duplicates import near_duplicates
from seabound.llm.packing import best_fit, pack, token_pieces
from seabound.llm.queries import packed_sequences
from seabound.llm.spot_signatures import signatures, similar
from seabound.llm.token_ids import WordEncoder


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(corpus):
    texts = {row.doc_id: shingles(row.text) for row in corpus.where("doc_id IS NOT NULL").collect()}
    smallest = {i: i for i in texts}
    for _ in texts:
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    found = near_duplicates(corpus).collect()
    assert len(found) == corpus.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == smallest
    assert all(r.n_shingles == len(texts[r.doc_id]) and r.kept == (r.component_id == r.doc_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert near_duplicates(corpus.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_last_document(corpus):
    held = defaultdict(list)
    rows = corpus.collect()
    for row in rows:
        for key in {line.strip(" \t\n\v\f\r").lower() for line in (row.text or "").split("\n")}:
            held[key].append(row.doc_id)
    found = drop_repeated_lines(corpus, batches=5)
    assert found.columns == [*corpus.columns, "n_lines", "n_dropped"]
    got = sorted((r.doc_id or 0, r.text or "", r.n_lines, r.n_dropped) for r in found.collect())
    want = []
    for row in rows:
        lines = (row.text or "").split("\n")
        keys = [line.strip(" \t\n\v\f\r").lower() for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 20 or len(held[key]) < 3 or row.doc_id is None or max(x or 0 for x in held[key]) == row.doc_id]
        want.append((row.doc_id or 0, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert got == sorted(want)
    assert sum(r[3] for r in got) == 11


def test_line_runs_are_merged_by_level(spark):
    runs = LineRuns(fan_in=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(7, batch), (batch + 10, batch)], "line long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.repeated(3).collect()] == [(7, 4)]
    # Every line stands in one run only; later documents are counted apart.
    assert sorted(r.line for run in runs.runs() for r in run.collect()) == [7, 10, 11, 12, 13, 14]
    assert [r.line for again in runs.again for r in again.collect()] == [7] * 4
    assert [r.line for r in runs.unseen(spark.createDataFrame([(7, 9), (99, 9)], "line long, doc_id long")).collect()] == [99]


def test_water_filling_stops_at_the_limits():
    assert water_fill(150, [3, 1, 2], [20, 200, 60]) == [20, 70, 60]
    assert water_fill(10, [1, 1], [0, 4]) == [0, 4]
    assert water_fill(5, [], []) == []


def test_mix_meets_its_targets(corpus):
    found = mix(corpus, lambda sources: [(3, 1, 2)[i % 3] for i in range(len(sources))])
    rows = found.collect()
    assert len(rows) == corpus.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r["taken"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix(corpus, lambda sources: [(3, 1, 2)[i % 3] for i in range(len(sources))]).collect()))
    assert repeated(found).where("text = ''").count() == 0


def test_token_ids_equal_the_tokenizer(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    encoder = WordEncoder(path)
    texts = ["", " ", "a  b", "a \n b", "a\n \nb", "x\t \ty", "don't we'll", "ß naïve, café.", "日本語 テスト 🙂", "<|endoftext|> x", "  lead", "trail  ", "1 2 3.5, x²"]
    want = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want == encoder.encode(texts)


def test_words_with_signs_are_merged_without_the_tokenizer(tokenizers):
    encoder = WordEncoder(f"{tokenizers}/byte_bpe_50k.json")
    # Made-up words with signs, digits and line ends.
    texts = ["naïve&&& it's.\nOver", "3.5% (été), we'll!", "été.\n\n don't\r\nx1y2"]
    want = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    left = []

    class Slow:
        def encode_batch(self, parts, add_special_tokens):
            left.extend(parts)
            return []

    encoder.tokenizer = Slow()
    assert encoder.encode(texts) == want and not left


def test_packing_keeps_every_token_once(corpus, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    found = pack(token_pieces(corpus, path)).toPandas()
    encoder = WordEncoder(path)
    want = []
    for row in corpus.collect():
        ids = encoder.encode([row.text or ""])[0] + bytes(4)
        starts = [0, *range((len(ids) // 4 - 1) % 2048 + 1, len(ids) // 4, 2048)]
        want += [(row.doc_id or 0, k, a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4]))]
    assert sorted(zip(found.doc_id.fillna(0).astype(int), found.piece, found.start, found.ids.map(bytes))) == sorted(want)
    assert (found.ids.map(len) == 4 * found.length).all()
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 2048
    assert found.sequence_id.nunique() <= found.length.sum() / 2048 + 2


def test_packed_sequences_have_a_digest_of_their_ids(spark, corpus, tokenizers, scratch, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    corpus.write.parquet(f"{scratch}/documents.parquet")
    pieces = token_pieces(corpus, f"{tokenizers}/byte_bpe_50k.json").collect()
    found = packed_sequences(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.start, r.ids_crc32) for r in found) == sorted((r.doc_id or 0, r.start, zlib.crc32(r.ids)) for r in pieces)


def test_best_fit_keeps_every_limit():
    lengths = np.array([600, 500, 400, 300, 200, 100, 50, 50])
    for rule in ("norm", "dot"):
        bins = best_fit(lengths, 1000, 3, 600_000, (1, 1, 1), rule)
        for b in set(bins):
            own = lengths[bins == b]
            assert own.sum() <= 1000 and len(own) <= 3 and (own**2).sum() <= 600_000


def test_every_capacity_can_choose_the_bin():
    # The last item fits both open bins: one has less token room, the other more documents.
    lengths = np.array([750, 400, 300, 100])
    chosen = [best_fit(lengths, 1000, 10, 10**6, weights).tolist() for weights in ((1, 0, 0), (0, 1, 0), (0, 0, 1))]
    assert chosen == [[0, 1, 1, 0], [0, 1, 1, 1], [0, 1, 1, 0]]
    # By default the other capacities only break ties, so no more bins are opened.
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 900, 400)
    assert best_fit(lengths, 2048, 2048, 2048**2).max() == best_fit(lengths, 2048, 2048, 2048**2, (1, 0, 0)).max()


def test_license_notices_are_found(spark):
    # Made-up texts around real notices.
    filler = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(1, f"{filler} Released under the\nMIT license. {filler}"), (2, filler), (3, None), (4, ""), (5, "All rights reserved"), (6, f"This work is licensed under the GNU General Public License, version 3. {filler}")],
        "doc_id long, text string",
    )
    assert sorted((r.doc_id, r.license, r.first_word) for r in scan_licenses(docs).collect()) == [(1, "mit", 300), (5, "all-rights-reserved", 0), (6, "gpl-3.0", 0)]


def test_related_licenses_are_told_apart(spark):
    # Made-up texts around real notices.
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["gpl-2.0"],
        "Released under the GNU General Public License.": ["gpl"],
        header.format(""): ["gpl-header"],
        header.format("Lesser "): ["lgpl-header"],
        header.format("Affero "): ["agpl-header"],
        "Licensed under the MIT License.": ["mit"],
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.": ["apache-2.0", "mit"],
        "Subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
        "Licensed under CC BY 3.0.": ["cc-by-3.0"],
        "Available under the ISC License": ["isc"],
        "Available under CC0 1.0": ["cc0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {text: sorted(r.license for r in found if r.doc_id == i) for i, text in enumerate(texts)} == texts


def test_similar_fingerprints_equal_brute_force(spark, corpus):
    # Made-up texts in which common words stand before changing ones.
    words = [f"the w{i} of x{i}" for i in range(40)]
    edited = [(1000 + i, " ".join(words[i % 7 : 40 - i % 5] + [f"and y{i}"] * (i % 3))) for i in range(30)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame([*edited, (2000, "the"), (2001, "the"), (2002, "?!")], "doc_id long, text string"))
    rows = [(r.doc_id, frozenset(r.spots)) for r in docs.select("doc_id", signatures(docs.text).alias("spots")).collect()]
    prints = {spots for _, spots in rows}
    links = {x: sum(x != y and len(x & y) >= 0.75 * len(x | y) for y in prints) for x in prints}
    smallest = {x: min((i for i, y in rows if x == y and i is not None), default=None) for x in prints}
    found = sorted(((r.doc_id, r.class_id, r.n_links) for r in similar(docs).collect()), key=str)
    assert found == sorted(((i, smallest[x], links[x]) for i, x in rows), key=str)
    assert max(n for *_, n in found) > 5
    assert similar(docs.limit(0)).count() == 0
