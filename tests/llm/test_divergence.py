"""Source divergence against a plain computation with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rows import ODD, none, odd, sentence
from triplane.llm import divergence


def plain_divergence(rows, least, top):
    counts, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in term)
                 for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in holding[lang].items() if n >= least]
        sources = [source for other, source in groups if other == lang]
        counts[lang, None] = sum((counts[lang, source] for source in sources), Counter())

        def shares(source):
            total = sum(counts[lang, source][term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[lang, source][term] + 1) // total for term in kept}

        p, q = {source: shares(source) for source in sources}, shares(None)
        for source in sources:
            pairs = [(-sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept), other.encode())
                     for other in sources if other != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept
                     if counts[lang, source][t] and p[source][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_divergence(spark, monkeypatch):
    draw = random.Random(5)
    words = sentence(1, 300).split() + ["Über", "ÜBER", "naïve", "x"]
    rows = [(" ".join(draw.choices(words[k % 50:], k=draw.randint(0, 60))), draw.choice(["de", "en", None]),
             draw.choice(["a", "b", "c", "ß", None])) for k in range(300)]
    rows += [(None, "fr", "a"), ("... 12", "fr", "b"), (ODD[8][1], "fr", None), (ODD[9][1], "xx", "a")] + rows[:5]
    frame = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    want = plain_divergence(rows, 3, 7)
    got = divergence.source_divergence(frame, top_terms=7).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    # Small parts must give the same as large ones.
    monkeypatch.setattr(divergence, "_TERMS_PER_TASK", 20)
    monkeypatch.setattr(divergence, "_THINNED_ROWS", 30)
    monkeypatch.setattr(divergence, "_HELD_TERMS", 10)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 16)
    assert {tuple(r) for r in divergence.source_divergence(frame, top_terms=7).collect()} == want


def test_skyband_holds_what_few_dominate():
    draw = np.random.default_rng(2)
    often, common = draw.integers(1, 40, 3_000), draw.integers(3, 60, 3_000)
    above = [((often[:k] >= often[k]) & (common[:k] <= common[k])).sum() for k in range(3_000)]
    assert divergence.skyband(often, common, 5).tolist() == np.flatnonzero(np.array(above) < 5).tolist()


def test_divergence_of_odd_rows(odd, none):
    assert divergence.source_divergence(odd).count() == 0  # one source, and no term in three documents
    assert divergence.source_divergence(none).count() == 0
