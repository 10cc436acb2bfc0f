"""The corpus operators on small rows made up for these tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from triplane.llm import (
    decontamination,
    language,
    license_scan,
    lines,
    packing,
    personal_data,
    sharding,
    simhash,
    toxicity,
    vector_search,
)
from triplane.llm.components import connected_components

from rows import ODD, documents, none, odd, sentence


def test_shards_are_even_and_stable():
    names = [f"s{k}" for k in range(7)]
    before = sharding.lookup_table(names, 1_009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    after = sharding.lookup_table(names[:-1], 1_009)
    assert np.mean([a != b for a, b in zip(before, after) if b != 6 and a != 6]) < 0.2
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1_000)


def test_shard_placement(odd, none):
    placed = sharding.place_on_shards(odd, ["doc_id"], ["a", "b"], 101).collect()
    assert len(placed) == len(ODD) and all(r["shard"] in ("a", "b") for r in placed)
    assert len({r["shard"] for r in placed if r["doc_id"] == 6}) == 1
    assert sharding.place_on_shards(none, ["doc_id"], ["a"], 101).count() == 0


def test_language(spark, odd, none):
    rows = [(k, sentence(k).replace("a", "ä") if k % 2 else sentence(k).replace("a", "y"), "de" if k % 2 else "en")
            for k in range(100, 160)]
    trees = language.train(documents(spark, rows[:40]))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(documents(spark, rows[40:]), trees).collect()}
    assert found == {i: lang for i, _, lang in rows[40:]}
    answers = language.identify(odd, trees).collect()
    assert len(answers) == len(ODD) and all(0 <= r["score"] <= 1 for r in answers)
    assert {r["doc_id"] for r in answers if r["lang_pred"] == "und"} == {1, 2, 3, 4}
    assert language.identify(none, language.train(none)).count() == 0
    assert language.keep_known_languages(documents(spark, rows), trees).count() == len(rows)


def test_code_length_does_not_depend_on_slices(monkeypatch):
    gram = np.arange(2_000) * 97 % (1 << 28)
    trees = language.build_trees(["a", "b"], np.arange(2_000) % 2, gram, np.ones(2_000, int) * 30)
    texts = pa.array([sentence(k, 50) for k in range(5)] + [None, "", "ab"])
    whole = language.code_lengths(trees, texts)[0]
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    assert np.allclose(whole, language.code_lengths(trees, texts)[0])


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    base = sentence(50, 200).split()
    texts = [t for _, t, _ in ODD]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 2)):
            copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    rows = [(k, t, None) for k, t in enumerate(texts)]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"])
           for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert got == {k: (f"{prints[k]:016x}", group[k]) for k in range(len(texts))}
    kept = simhash.drop_near_duplicates(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_near_duplicates_of_odd_rows(odd, none):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert {r["component_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(none).count() == 0


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (7, 7), (55, 54)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100, 102: 100, 54: 54, 55: 54}


def test_test_items_are_found(spark, odd, none):
    items = [(k, sentence(200 + k, n)) for k, n in enumerate((40, 25, 6, 5, 3, 1))] + [(9, None), (10, ""), (None, "x y")]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{sentence(k, 300)} {(t or '').upper()}, {sentence(k + 50, 3_000)}", None)
            for k, (_, t) in enumerate(items)]
    rows += [(50, " ".join(items[0][1].split()[:36]), None), (51, " ".join(items[0][1].split()[:25]), None)]
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_test_items(documents(spark, rows), table).collect()}
    assert got == {(k, k) for k in range(6)} | {(50, 0)}
    blocks = decontamination.find_test_items(documents(spark, rows), table, block=2)
    assert {(r["doc_id"], r["item_id"]) for r in blocks.collect()} == got
    clean = decontamination.drop_contaminated(documents(spark, rows), table)
    assert {r["doc_id"] for r in clean.collect()} == {6, 7, 8, 51} and clean.columns == documents(spark, []).columns
    assert decontamination.drop_contaminated(odd, table.limit(0)).count() == len(ODD)
    assert decontamination.find_test_items(none, table).count() == 0


def test_packing_keeps_every_token(spark, odd, none):
    lengths = np.random.default_rng(1).integers(1, 500, 3_000)
    number, offset, capacity = packing.pack_lengths(lengths, (128, 256, 512))
    for b in range(len(capacity)):
        own = np.flatnonzero(number == b)
        own = own[np.argsort(offset[own])]
        assert (offset[own] == np.concatenate([[0], np.cumsum(lengths[own])[:-1]])).all()
        assert lengths[own].sum() <= capacity[b] and not (lengths[own].sum() <= capacity[b] // 2 and capacity[b] > 128)
    assert lengths.sum() > 0.97 * capacity.sum()
    plan = packing.pack(odd).collect()
    for doc_id, text, _ in {r for r in ODD if r[0] != 6}:
        pieces = sorted((r["start"], r["length"]) for r in plan if r["doc_id"] == doc_id)
        data = (text or "").encode() + b"\0"
        assert b"".join(data[a:a + n] for a, n in pieces) == data
    assert sum(r["doc_id"] == 6 for r in plan) == 2 and packing.pack(none).count() == 0


def test_sequence_lengths_are_chosen_by_cost():
    draw = np.random.default_rng(3)

    def cost(lengths, capacities):
        return sum(map(packing.sequence_cost, packing.pack_lengths(lengths, capacities)[2].tolist()))

    mixed = np.clip(np.exp(draw.normal(7, 1.2, 5_000)).astype(int), 1, 16_384)
    assert len(np.unique(packing.pack_lengths(mixed, packing.CAPACITIES)[2])) == 4
    assert cost(mixed, packing.CAPACITIES) < 0.9 * cost(mixed, (16_384,))
    for short in (draw.integers(1_100, 2_048, 3_000), draw.integers(300, 2_048, 3_000)):
        assert cost(short, packing.CAPACITIES) <= min(cost(short, (size,)) for size in packing.CAPACITIES)


def test_repeated_rows_are_packed_in_many_groups(spark):
    plan = packing.pack(documents(spark, [(None, None, None)] * 2_000), pieces_per_group=200)
    groups = plan.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert sum(r["count"] for r in groups) == 2_000 and max(r["count"] for r in groups) < 400


def test_repeated_lines_go(spark, odd, none):
    a, b, c = sentence(1, 90), sentence(2, 60), sentence(3, 60)
    near = a.replace(a.split()[40], "other", 1)
    rows = [(1, f"{a}\n\n{b}", None), (2, f"{c}\n{b.upper()}!", None), (3, f"{near}\n{a}", None), (4, f"--\n{b}", None),
            (5, None, None), (6, "", None)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: f"{a}\n\n{b}", 2: c, 5: None, 6: ""}
    kept = lines.drop_repeated_lines(odd)
    assert kept.columns == odd.columns and kept.dtypes == odd.dtypes and kept.count() == len(ODD)
    assert lines.drop_repeated_lines(none).count() == 0


def word_edits(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def changed(draw, line, edits):
    """A copy of a line with words changed, left out and added."""
    copy = list(line)
    for k in range(edits):
        at = draw.randrange(len(copy))
        copy[at:at + draw.randint(0, 1)] = draw.choice([[], [f"new{'abcdefghijk'[k]}"]])
    return copy


def test_lines_of_crowded_buckets_meet(spark):
    # Made-up lines that share 14 of 20 words, so hundreds meet in a bucket; only the two of a family are alike.
    common, texts = ["characteristically", "internationalization", *sentence(0, 12).split()], []
    for family in range(300):
        name = f"q{chr(97 + family // 20)}{chr(97 + family % 20)}"
        own = [word + name for word in sentence(family + 1, 6).split()]
        texts += [" ".join([*common, *own]), " ".join([*common, *own[:-1], "other"])]
    rows = documents(spark, [(k, text, None) for k, text in enumerate(texts)])
    kept = {r["doc_id"] for r in lines.drop_repeated_lines(rows).collect()}
    firsts = set(range(0, 600, 2))
    # Fingerprints of very few copies have no block in common.
    assert firsts <= kept and len(kept - firsts) <= 6


@pytest.mark.parametrize("hardest, found", [(False, 0.9), (True, 0.8)])
def test_near_lines_are_found(spark, hardest, found):
    # Lines of 10 to 40 made-up words, with copies up to the limit, or most of them just at it and beyond.
    draw, texts = random.Random(5), []
    for seed in range(120):
        line = sentence(seed, draw.randint(10, 40)).split()
        n = len(line)
        edits = {1, n // 5, n // 4, n // 5 + 1} if hardest else [draw.randint(1, n // 5) for _ in range(2)]
        texts += [line, *[changed(draw, line, k) for k in edits]]
    texts = [list(t) for t in dict.fromkeys(map(tuple, texts)) if t]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        longest = max(len(texts[a]), len(texts[b]))
        if abs(len(texts[a]) - len(texts[b])) * 5 <= longest and word_edits(texts[a], texts[b]) * 5 <= longest:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = documents(spark, [(k, " ".join(t), None) for k, t in enumerate(texts)])
    kept = {r["doc_id"] for r in lines.drop_repeated_lines(rows).collect()}
    # A few near lines may be missed, but no other line may go.
    assert set(group) <= kept and len(kept - set(group)) <= (1 - found) * (len(texts) - len(set(group)))


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(found))


def test_personal_data_base_spans(spark, none):
    # All addresses and numbers are made up for this test.
    texts = [t for _, t, _ in ODD] + [
        "é😀 mail a.b@c.example.org_d@e.fr, x@y", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.002.003.004", "7" * 30_000,
        "card 4111 1111 1111 1111-5 or 4111-1111-1111-1111 or 4111111111111112", "+1 (724) 555-7058 +12 +1 555 555 55 ",
        "a" * 30_000 + "@", "+1.2.3.4 4111 1111 1111 1111 +44 20 7946 0958."]
    texts += ["".join(random.Random(k).choice("0123456789.- +@ab()") for _ in range(400)) for k in range(40)]
    rows = documents(spark, [(k, t, None) for k, t in enumerate(texts)])
    for r in personal_data.find_personal_data(rows, personal_data.Judge()).collect():
        base = plain_spans(texts[r["doc_id"]])
        assert r["spans"] == base and r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert r["n_ip"] == base.count("ip:")
    judge = personal_data.train(rows)
    for r in personal_data.find_personal_data(rows, judge).collect():
        base = plain_spans(texts[r["doc_id"]])
        assert set(base.split(",")) - {""} <= set(r["spans"].split(","))
    assert personal_data.find_personal_data(none, personal_data.train(none)).count() == 0


def test_loose_spellings_are_added(spark):
    # All names, addresses and numbers are made up for this test.
    rows = []
    for k in range(60):
        rows += [f"Write to ann{k}@mail.example.org or call +44 20 7946 0{k + 100} or phone +1 (724) 555-7{k + 100}.",
                 f"Values {k + 10} 20 30, {k + 10} 200 4000 and 4111 1111 1111 {k + 1200}; see me (at) noon. Then go."]
    loose = {"email": "jane (at) example.org", "phone": "0044 20 7946 0958"}
    rows += [f"Write to {loose['email']} today", f"Please call {loose['phone']} today", "Please phone (724) 555-7058 today",
             "From 2021-03-04 12 30 on", "See you (at) noon. Then we go"]
    table = documents(spark, [(k, t, None) for k, t in enumerate(rows)])
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(table, personal_data.train(table)).collect()}
    assert [found[k] for k in range(120, 125)] == ["email:9:30", "phone:12:29", "phone:13:27", "", ""]


def test_toxicity_learns_word_families(spark, odd, none):
    draw = random.Random(5)
    rows, labels = [], []
    for k in range(500):
        text = sentence(1_000 + k, draw.randint(20, 150)).split()
        if k % 4 == 0:  # an invented insult in changing forms
            for _ in range(1 + len(text) // 20):
                text.insert(draw.randrange(len(text)), "zwick" + draw.choice(["el", "or", "ung", "en"]))
        rows.append((k, " ".join(text), None))
        labels.append((k, int(k % 4 == 0)))
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    network = toxicity.train(documents(spark, rows), table, F.col("doc_id") < 400)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_documents(documents(spark, rows), network).collect()}
    assert np.mean([found[k] == y for k, y in labels[400:]]) > 0.9
    scores = toxicity.score_documents(odd, network).collect()
    assert len(scores) == len(ODD) and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.score_documents(none, toxicity.train(none, table)).count() == 0


def test_gradients_match_differences():
    net = toxicity.Network(np.zeros(0, np.uint64))
    draw = np.random.default_rng(2)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x = draw.standard_normal((9, 2 * toxicity.EMBEDDING))
    number = draw.integers(-1, 9, (4, 6))
    keep = {}
    score = net.forward(x, number, keep)
    g, to_x = net.gradients(x, keep, np.ones(4))
    for name in ("in0", "loop1", "look", "pick", "out", "bias0"):
        at = tuple(draw.integers(0, s) for s in net.p[name].shape)
        net.p[name][at] += 1e-2
        up = net.forward(x, number).sum()
        net.p[name][at] -= 2e-2
        down = net.forward(x, number).sum()
        net.p[name][at] += 1e-2
        assert abs((up - down) / 2e-2 - g[name][at]) < 2e-3, name
    assert np.isfinite(score).all() and to_x.shape == x.shape


@pytest.mark.parametrize("scale", [1, 40])
def test_top_k_matches_brute_force(spark, scale):
    draw = np.random.default_rng(4)
    rows = [(k, (draw.standard_normal(8) * (1 + scale * (k % 50 == 0))).round(1).tolist()) for k in range(700)]
    rows += [(1_000 + k, rows[0][1]) for k in range(30)] + [(2_000, None), (2_100, [1.0, None]), (2_200, [float("nan")]),
                                                           (2_300, [float("inf")]), (2_400, []), (2_500, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    whole = {r[0]: [int(np.floor(1024 * float(np.float32(x)))) for x in r[1]] for r in rows
             if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    expected = set()
    for q in (q for q in whole if q % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in whole if c != q)[:10]
        expected |= {(q, k + 1, c, -s) for k, (s, c) in enumerate(scores)}
    assert {tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 100 == 0).collect()} == expected
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_licences(spark, odd, none):
    text = ("Made-up header. Licensed under the Apache License, Version 2.0 (the \"License\").\n"
            "Released under the MIT License.\nSome words\nLicensed under CC BY-NC 4.0.\n")
    found = [x["licence"] for x in license_scan.licences(text)]
    assert found == ["Apache-2.0", "MIT", "CC-BY-NC-4.0"]
    bsd = [license_scan.SENTENCES[k] for k in ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse")]
    assert [x["licence"] for x in license_scan.licences(". ".join(bsd) + ".")] == ["BSD-3-Clause"]
    assert [x["licence"] for x in license_scan.licences(". ".join(bsd[:3]) + ".")] == ["BSD-2-Clause"]
    assert license_scan.licences(". ".join(bsd[::-1])) == []
    assert all(r["licences"] == [] for r in license_scan.scan_licences(odd).collect())
    assert license_scan.scan_licences(none).count() == 0


GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
NOTICES = {
    "This project is licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    GPL.format(""): "GPL-3-or-later", GPL.format("Lesser "): "LGPL-3-or-later", GPL.format("Affero "): "AGPL-3-or-later",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
    "Copyright 2020 A. Body\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or "
    "without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all "
    "copies.": "ISC",
    "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 "
    "which is available at\nhttps://www.eclipse.org/legal/epl-2.0/": "EPL-2.0",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "This work is licensed under CC0 1.0 Universal.": "CC0-1.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
}


@pytest.mark.parametrize("notice", NOTICES)
def test_common_notices_are_known_in_comments_too(notice):
    rows = notice.split("\n")
    for text in (notice, "/*\n * " + "\n * ".join(rows) + "\n */\nint x;", "# " + "\n# ".join(rows), "// " + "\n// ".join(rows)):
        found = license_scan.licences(text)
        assert [x["licence"] for x in found] == [NOTICES[notice]], text
        assert 0 <= found[0]["start"] < found[0]["end"] <= len(text)


def test_personal_data_is_learned_from_every_example(spark, monkeypatch):
    from triplane.llm import personal_data

    class Learned(Exception):
        pass

    class Recorder:
        def __init__(self, **settings):
            pass

        def fit(self, examples):
            raise Learned(examples.filter("label = 0").count())

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorder)
    # Made-up addresses and card numbers with a wrong check digit.
    documents = spark.range(4000).selectExpr(
        "id as doc_id", "concat('Write to user', id, '@example.org, not 1234 5678 9012 3456.') as text")
    with pytest.raises(Learned) as learned:
        personal_data.train(documents)
    # Two candidates of each text can be no personal data; a quarter is held back.
    assert 5800 < learned.value.args[0] < 6200
