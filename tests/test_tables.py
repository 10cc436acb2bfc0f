"""Laws checked over the smallest copy of the input tables."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_frame
from triplane.functions.terms import nquads_line
from triplane.operators import encoding, quads, stats
from triplane.plans import landing, loads
from triplane.plans import docs as doc_plans
from triplane.sources import lines as line_reader
from triplane.sources.tables import read_input


@pytest.fixture(scope="module")
def line_set(spark, small_tables):
    return quads.line_set(read_input(spark, small_tables, "nt_lines")).cache()


def test_counts_sum_to_quads(spark, line_set):
    n = line_set.count()
    assert stats.card_predicate(line_set).agg(F.sum("n")).collect()[0][0] == n
    assert stats.card_context(line_set).agg(F.sum("n")).collect()[0][0] == n
    cards = stats.cardinalities(encoding.encode_quads(line_set))
    sums = {r["kind"]: r["s"] for r in cards.groupBy("kind").agg(F.sum("n").alias("s")).collect()}
    assert sums == {"C": n, "P": n, "PO": n}


def test_distinct_per_predicate_is_exact(spark, line_set):
    got = {r["p"]: (r["subjects"], r["objects"]) for r in stats.distinct_per_predicate(line_set).collect()}
    brute = {}
    for r in line_set.collect():
        s, o = brute.setdefault(r["p"], (set(), set()))
        s.add(r["s"])
        o.add((r["o"], r["o_kind"], r["o_datatype"], r["o_lang"]))
    assert got == {p: (len(s), len(o)) for p, (s, o) in brute.items()}


def test_occurrences_sum_to_statement_lines(spark, small_tables):
    lines = read_input(spark, small_tables, "nt_lines")
    total = quads.distinct_quads(lines).agg(F.sum("occurrences")).collect()[0][0]
    assert total == quads.statement_occurrences(lines).count()


def test_export_round_trip(spark, line_set):
    text = "\n".join(r["v"] for r in line_set.select(
        nquads_line(*[F.col(c) for c in quads.QUAD_COLUMNS]).alias("v")).collect())
    back = line_reader.read_nquads(lines_frame(spark, text, "/x/all.nq"), scope_bnodes=False)
    back = back.select(*quads.QUAD_COLUMNS)
    assert back.subtract(line_set).count() == 0 and line_set.subtract(back).count() == 0


def test_index_files_are_sorted(spark, line_set):
    index = landing.indexes.build_index(encoding.encode_quads(line_set), "index_posc", partitions=3)
    rows = index.rdd.glom().collect()
    flat = [tuple(bytes(x) if x is not None else b"" for x in r) for part in rows for r in part]
    assert flat == sorted(flat)


def test_incremental_load_is_idempotent(spark, small_tables):
    store = doc_plans.seeded_store(spark, read_input(spark, small_tables, "stored_docs"))
    once = doc_plans.incremental_load(spark, small_tables, store, loads.DUMPS_SOURCE, None, False)
    once_rows = sorted((r["doc_id"], r["version"], len(r["text"])) for r in once.collect())
    twice = doc_plans.incremental_load(spark, small_tables, store, loads.DUMPS_SOURCE, None, False)
    assert sorted((r["doc_id"], r["version"], len(r["text"])) for r in twice.collect()) == once_rows


def test_strict_bulk_load_names_bad_file(spark, small_tables):
    with pytest.raises(line_reader.UnparseableFileError) as err:
        loads.source_quads(spark, small_tables, "/landing/kg/incoming/*/*", strict=True)
    assert "/landing/kg/incoming/" in err.value.path


def test_load_run_preview_follows_manifest_and_validation(spark, small_tables):
    preview = landing.load_run_preview(spark, small_tables).collect()
    manifest = landing.source_manifest(spark, small_tables).collect()
    assert sorted((r["run_id"], r["pattern"], r["path"] or "") for r in preview) == \
        sorted((r["run_id"], r["pattern"], r["path"] or "") for r in manifest)
    status = {r["path"]: r["status"] for r in landing.validate_sources(spark, small_tables).collect()}
    for r in preview:
        assert r["status"] == (status[r["path"]] if r["path"] else "missing")


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_refreshed_postings_equal_a_full_rebuild(spark, copy):
    import os

    from triplane.operators import documents as doc_ops
    from triplane.operators import search
    from triplane.plans import search as search_plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    stored = read_input(spark, folder, "stored_docs")
    replayed = doc_ops.apply_requests(stored, read_input(spark, folder, "doc_ops"), doc_plans.ALL_REQUESTS).cache()
    new_docs = doc_ops.final_documents(replayed, stored)
    refreshed = search_plans.refresh_postings(search.text_postings(stored), new_docs, doc_ops.outcomes(replayed))
    full = search.text_postings(new_docs)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def _python_line_set(rows):
    """A plain-Python reading of statement lines, written independently of
    the Spark parser, for comparison."""
    import hashlib
    import re

    iri = r"<([A-Za-z][A-Za-z0-9+.\-]*:[^<>\"{}|^`\\\x00-\x20]*)>"
    bnode = r"_:([\w](?:[\w\-.]*[\w\-])?)"
    lit = r'"((?:[^"\\\n\r]|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^' + iri + ")?"
    term = f"(?:{iri}|{bnode})"
    line_re = re.compile(rf"^[ \t]*{term}[ \t]*{iri}[ \t]*(?:{iri}|{bnode}|{lit})[ \t]*(?:{term}[ \t]*)?\.[ \t]*(?:#.*)?\r?$")
    escapes = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}

    def unescape(text):
        return re.sub(r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)",
                      lambda m: chr(int(m.group(1)[1:], 16)) if m.group(1)[0] in "uU" else escapes[m.group(1)], text)

    by_file, bad = {}, set()
    for path, value in rows:
        if re.match(r"^\s*(#.*)?$", value, re.S):
            continue
        m = line_re.match(value)
        if not m:
            bad.add(path)
            continue
        by_file.setdefault(path, []).append(m.groups())
    quads_out = set()
    for path, groups in by_file.items():
        if path in bad:
            continue
        scope = "_:" + hashlib.md5(path.encode()).hexdigest()[:12] + "_"
        nquads = path.lower().removesuffix(".gz").endswith(".nq")
        for g in groups:
            s = unescape(g[0]) if g[0] else scope + g[1]
            if g[3] is not None:
                o, kind, dt, lang = unescape(g[3]), "iri", None, None
            elif g[4] is not None:
                o, kind, dt, lang = scope + g[4], "bnode", None, None
            else:
                lang = g[6].lower() if g[6] else None
                dt = ("http://www.w3.org/1999/02/22-rdf-syntax-ns#langString" if lang
                      else unescape(g[7]) if g[7] else "http://www.w3.org/2001/XMLSchema#string")
                o, kind = unescape(g[5]), "literal"
            graph = (unescape(g[8]) if g[8] else scope + g[9]) if nquads and (g[8] or g[9]) else None
            quads_out.add((s, unescape(g[2]), o, kind, dt, lang, graph))
    return quads_out


def test_line_set_matches_a_plain_python_reading(spark, small_tables, line_set):
    rows = [(r["path"], r["value"]) for r in read_input(spark, small_tables, "nt_lines").collect()]
    expected = _python_line_set(rows)
    got = {tuple(r) for r in line_set.collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_line_set_matches_plain_python_on_other_copies(spark, copy):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    lines = read_input(spark, folder, "nt_lines")
    expected = _python_line_set([(r["path"], r["value"]) for r in lines.collect()])
    assert {tuple(r) for r in quads.line_set(lines).collect()} == expected


def test_incremental_load_matches_plain_python(spark, small_tables):
    stored = {r["doc_id"]: {"uri": r["uri"], "context": r["context"], "text": list(r["text"]),
                            "props": {k: list(v) for k, v in r["props"].items()}, "version": r["version"]}
              for r in read_input(spark, small_tables, "stored_docs").collect()}
    dumps = read_input(spark, small_tables, "nt_lines").filter(F.col("path").startswith("/landing/kg/dumps/"))
    new = {}
    for r in quads.line_set(dumps).filter(F.col("o_kind") == "literal").collect():
        doc_id = r["s"] if r["g"] is None else f"{r['s']} {r['g']}"
        entry = new.setdefault(doc_id, {"uri": r["s"], "context": r["g"], "props": {}})
        entry["props"].setdefault(r["p"], set()).add(r["o"])
    expected = dict(stored)
    for doc_id, entry in new.items():
        values = set().union(*entry["props"].values())
        if doc_id not in stored:
            expected[doc_id] = {"uri": entry["uri"], "context": entry["context"], "text": sorted(values),
                                "props": {k: sorted(v) for k, v in entry["props"].items()}, "version": 1}
            continue
        old = stored[doc_id]
        props = {k: list(v) for k, v in old["props"].items()}
        for k, v in entry["props"].items():
            have = props.get(k, [])
            props[k] = have + sorted(v - set(have))
        text = old["text"] + sorted(values - set(old["text"]))
        added = text != old["text"] or props != old["props"]
        expected[doc_id] = {"uri": old["uri"], "context": old["context"], "text": text, "props": props,
                            "version": old["version"] + (1 if added else 0)}
    store = doc_plans.seeded_store(spark, read_input(spark, small_tables, "stored_docs"))
    got = doc_plans.incremental_load(spark, small_tables, store, loads.DUMPS_SOURCE, None, False).collect()
    got = {r["doc_id"]: {"uri": r["uri"], "context": r["context"], "text": list(r["text"]),
                         "props": {k: list(v) for k, v in r["props"].items()}, "version": r["version"]}
           for r in got}
    assert got == expected


def test_search_text_matches_plain_python_bm25(spark, small_tables):
    import math
    import re
    from collections import Counter

    from triplane.plans import search as search_plans

    def toks(value):
        return re.findall(r"[^\W_]+", value.translate({0x03A3: 0x03C3, 0x0130: 0x69}).lower())

    docs = {r["doc_id"]: Counter(t for v in r["text"] for t in toks(v))
            for r in read_input(spark, small_tables, "stored_docs").collect()}
    docs = {d: c for d, c in docs.items() if sum(c.values()) > 0}
    n_docs = len(docs)
    avgdl = sum(sum(c.values()) for c in docs.values()) / n_docs
    df = Counter(t for c in docs.values() for t in c)
    expected = {}
    for q in read_input(spark, small_tables, "text_queries").collect():
        for d, c in docs.items():
            dl = sum(c.values())
            score = 0.0
            hit = False
            for t in set(toks(q["query"])):
                if c[t]:
                    hit = True
                    idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                    score += idf * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * dl / avgdl))
            if hit:
                expected[(q["query_id"], d)] = round(score, 6)
    got = {(r["query_id"], r["doc_id"]): round(r["score"], 6)
           for r in search_plans.search_text(spark, small_tables).collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_radius_search_matches_all_pairs(spark, copy):
    import math
    import os

    from triplane.plans import geo as geo_plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    factors = {"metre": 1.0, "degree": 111319.4908, "radian": 6371008.7714, "unity": math.pi * 6371008.7714}
    points = geo_plans.geo_points(spark, folder).collect()
    expected = {}
    for q in read_input(spark, folder, "geo_queries").collect():
        if q["relation"] is not None or q["lon"] is None or q["distance"] is None or q["distance"] < 0:
            continue
        factor = next((f for name, f in factors.items() if q["unit"] and q["unit"].endswith(name)), None)
        if factor is None:
            continue
        radius = q["distance"] * factor
        for p in points:
            if p["property"] != q["property"] or (q["context"] is not None and p["context"] != q["context"]):
                continue
            p1, p2 = math.radians(q["lat"]), math.radians(p["lat"])
            h = (math.sin((p2 - p1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(p["lon"] - q["lon"]) / 2) ** 2)
            d = 2 * 6371008.7714 * math.asin(math.sqrt(min(1.0, h)))
            key = (q["query_id"], p["doc_id"])
            if d <= radius and (key not in expected or d / factor < expected[key]):
                expected[key] = d / factor
    got = {(r["query_id"], r["doc_id"]): r["distance"] for r in geo_plans.geo_within_distance(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) <= 1e-6 * max(1.0, expected[k]) for k in got)


def test_cardinalities_equal_the_string_keyed_counts(spark, line_set):
    from triplane.functions.terms import object_term, resource_term

    cards = stats.cardinalities(encoding.encode_quads(line_set)).collect()
    terms = {bytes(r["id"]): r["term"] for r in encoding.term_dictionary(line_set).collect()}
    got = {(r["kind"], terms.get(bytes(r["id1"])) if r["id1"] else None,
            terms.get(bytes(r["id2"])) if r["id2"] else None): r["n"] for r in cards}
    c = stats.card_context(line_set).select(
        F.lit("C").alias("k"), F.when(F.col("g").isNotNull(), resource_term(F.col("g"))).alias("a"),
        F.lit(None).cast("string").alias("b"), "n")
    p = stats.card_predicate(line_set).select(F.lit("P"), resource_term(F.col("p")), F.lit(None).cast("string"), "n")
    po = stats.card_predicate_object(line_set).select(
        F.lit("PO"), resource_term(F.col("p")),
        object_term(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")), "n")
    expected = {(r[0], r[1], r[2]): r[3] for r in c.union(p).union(po).collect()}
    assert got == expected


def test_top_k_matches_ranking_in_python(spark, small_tables):
    from triplane.plans import search as search_plans

    caps = {r["query_id"]: r["max_docs"] for r in read_input(spark, small_tables, "text_queries").collect()}
    hits = {}
    for r in search_plans.search_text(spark, small_tables).collect():
        hits.setdefault(r["query_id"], []).append((float(f"{r['score']:.8e}"), r["doc_id"]))
    expected = set()
    for qid, rows in hits.items():
        ordered = sorted(rows, key=lambda x: (-x[0], x[1]))
        cap = caps[qid]
        for rank, (_, doc_id) in enumerate(ordered, start=1):
            if cap <= 0 or rank <= cap:
                expected.add((qid, rank, doc_id))
    got = {(r["query_id"], r["rank"], r["doc_id"]) for r in search_plans.search_top_k(spark, small_tables).collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_polygon_relations_match_python(spark, copy):
    import os
    import re

    from triplane.plans import geo as geo_plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    points = geo_plans.geo_points(spark, folder).collect()

    def ring_of(wkt):
        body = re.match(r"(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)", wkt).group(1)
        return [tuple(float(x) for x in pair.split()) for pair in body.split(",")]

    def on_edge(ring, x, y):
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if abs(cross) <= 1e-12 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
        return False

    def inside(ring, x, y):
        crossings = 0
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                crossings += 1
        return crossings % 2 == 1 and not on_edge(ring, x, y)

    expected = set()
    for q in read_input(spark, folder, "geo_queries").collect():
        if q["relation"] not in ("intersects", "disjoint", "within", "covers") or not q["shape_wkt"]:
            continue
        ring = ring_of(q["shape_wkt"])
        per_doc = {}
        for p in points:
            if p["property"] == q["property"] and (q["context"] is None or p["context"] == q["context"]):
                per_doc.setdefault(p["doc_id"], []).append(
                    (inside(ring, p["lon"], p["lat"]), on_edge(ring, p["lon"], p["lat"])))
        for doc_id, tests in per_doc.items():
            touches = any(i or o for i, o in tests)
            keep = {"intersects": touches, "disjoint": not touches,
                    "within": all(i for i, _ in tests), "covers": all(i or o for i, o in tests)}[q["relation"]]
            if keep:
                expected.add((q["query_id"], doc_id))
    got = {(r["query_id"], r["doc_id"]) for r in geo_plans.geo_relation(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01", "odd"])
def test_request_log_matches_a_sequential_replay(spark, copy):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    table = {r["doc_id"]: {"uri": r["uri"], "context": r["context"], "text": list(r["text"]),
                           "props": {k: list(v) for k, v in r["props"].items()}, "version": r["version"]}
             for r in read_input(spark, folder, "stored_docs").collect()}
    requests = {}
    for r in read_input(spark, folder, "doc_ops").collect():
        requests.setdefault(r["op_id"], r)

    def flat(props):
        return [v for k in sorted(props) for v in (props[k] or []) if v is not None]

    for r in sorted(requests.values(), key=lambda r: (r["issued_at"], r["op_id"])):
        props = {k: list(v or []) for k, v in (r["props"] or {}).items()}
        doc_id = r["doc_id"] if r["doc_id"] is not None else (
            None if r["uri"] is None else r["uri"] if r["context"] is None else f"{r['uri']} {r['context']}")
        doc = table.get(doc_id)
        if r["op"] == "clear_contexts":
            for key in [k for k, d in table.items() if d["context"] in (r["contexts"] or [])]:
                del table[key]
        elif doc_id is None:
            continue
        elif r["op"] == "merge":
            if doc is None:
                clean = {k: list(dict.fromkeys(v for v in vals if v is not None)) for k, vals in props.items()}
                table[doc_id] = {"uri": r["uri"], "context": r["context"], "props": clean,
                                 "text": flat(clean), "version": 1}
            else:
                added = False
                for k in sorted(props):
                    for v in props[k]:
                        if v is None:
                            continue
                        target = doc["props"].setdefault(k, [])
                        if v not in target:
                            target.append(v)
                            added = True
                        if v not in doc["text"]:
                            doc["text"].append(v)
                            added = True
                doc["version"] += 1 if added else 0
        elif r["op"] == "put":
            table[doc_id] = {"uri": r["uri"], "context": r["context"], "props": props, "text": flat(props),
                             "version": 1 if doc is None else doc["version"] + 1}
        elif r["op"] == "insert" and doc is None:
            table[doc_id] = {"uri": r["uri"], "context": r["context"], "props": props, "text": flat(props),
                             "version": 1}
        elif r["op"] == "update" and doc is not None and doc["version"] == r["version"]:
            doc["props"].update(props)
            doc["text"] = flat(doc["props"])
            doc["version"] += 1
        elif r["op"] == "delete" and doc is not None and doc["version"] == r["version"]:
            del table[doc_id]
    got = {r["doc_id"]: {"uri": r["uri"], "context": r["context"], "text": list(r["text"]),
                         "props": {k: list(v) for k, v in r["props"].items()}, "version": r["version"]}
           for r in doc_plans.docs_apply_ops(spark, folder).collect()}
    assert got == table


def test_initial_load_matches_plain_python(spark, small_tables):
    stored = {r["doc_id"]: {"uri": r["uri"], "context": r["context"], "text": list(r["text"]),
                            "props": {k: list(v) for k, v in r["props"].items()}, "version": r["version"]}
              for r in read_input(spark, small_tables, "stored_docs").collect()}
    dumps = read_input(spark, small_tables, "nt_lines").filter(F.col("path").startswith("/landing/kg/dumps/"))
    built = {}
    for r in quads.line_set(dumps).filter(F.col("o_kind") == "literal").collect():
        built.setdefault(r["s"], {}).setdefault(r["p"], []).append(r["o"])
    expected = dict(stored)
    for s, props in built.items():
        props = {k: sorted(v) for k, v in props.items()}
        text = sorted(v for vals in props.values() for v in vals)
        old = stored.get(s)
        if old is None:
            version = 1
        elif old["props"] == props and old["text"] == text:
            version = old["version"]
        else:
            version = old["version"] + 1
        expected[s] = {"uri": s, "context": None, "text": text, "props": props, "version": version}
    store = doc_plans.seeded_store(spark, read_input(spark, small_tables, "stored_docs"))
    got = {r["doc_id"]: {"uri": r["uri"], "context": r["context"], "text": list(r["text"]),
                         "props": {k: list(v) for k, v in r["props"].items()}, "version": r["version"]}
           for r in doc_plans.initial_load(spark, small_tables, store, loads.DUMPS_SOURCE, None, False).collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_clause_search_matches_plain_python(spark, copy):
    import math
    import os
    import re
    from collections import Counter

    from triplane.plans import search as search_plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)

    def toks(value):
        return re.findall(r"[^\W_]+", (value or "").translate({0x03A3: 0x03C3, 0x0130: 0x69}).lower())

    docs = read_input(spark, folder, "stored_docs").collect()
    fields = {}
    for d in docs:
        fields.setdefault("", {})[d["doc_id"]] = [toks(v) for v in d["text"]]
        for k, vals in d["props"].items():
            fields.setdefault(k, {})[d["doc_id"]] = [toks(v) for v in vals]
    stats = {}
    for f, per_doc in fields.items():
        lengths = {d: sum(len(t) for t in vals) for d, vals in per_doc.items()}
        corpus = {d: n for d, n in lengths.items() if n > 0} if f == "" else lengths
        df = Counter(t for d in corpus for t in {t for v in per_doc[d] for t in v})
        stats[f] = (len(corpus), sum(corpus.values()) / max(len(corpus), 1), df, corpus)

    def bm25(f, doc, terms):
        n, avgdl, df, corpus = stats[f]
        if doc not in corpus:
            return 0.0, False
        counts = Counter(t for v in fields[f][doc] for t in v)
        score, hit = 0.0, False
        for t in set(terms):
            if counts[t]:
                hit = True
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                score += idf * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * corpus[doc] / avgdl))
        return score, hit

    uri = {d["doc_id"]: d["uri"] for d in docs}
    expected = {}
    for q in read_input(spark, folder, "text_queries").collect():
        if q["clauses"] is None:
            continue
        f = q["property"] or ""
        if f not in fields:
            continue
        for doc, values in fields[f].items():
            if q["subject"] is not None and uri[doc] != q["subject"]:
                continue
            musts = shoulds = nots = 0
            score = 0.0
            for c in q["clauses"]:
                if c["kind"] == "prefix":
                    prefix = (c["text"] or "").translate({0x03A3: 0x03C3, 0x0130: 0x69}).lower()
                    matched, add = any(t.startswith(prefix) for v in values for t in v), 1.0
                else:
                    terms = toks(c["text"])
                    add, hit = bm25(f, doc, terms)
                    if c["kind"] == "phrase":
                        k = len(terms)
                        hit = k > 0 and any(v[i:i + k] == terms for v in values for i in range(len(v)))
                    matched = hit
                if matched:
                    if c["occur"] == "must":
                        musts += 1
                    elif c["occur"] == "should":
                        shoulds += 1
                    else:
                        nots += 1
                    if c["occur"] != "must_not":
                        score += add
            need = sum(1 for c in q["clauses"] if c["occur"] == "must")
            if nots == 0 and musts == need and (need > 0 or shoulds > 0):
                expected[(q["query_id"], doc)] = round(score, 6)
    got = {(r["query_id"], r["doc_id"]): round(r["score"], 6)
           for r in search_plans.search_clauses(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_manifest_matches_python_globs(spark, copy):
    import os
    import re

    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    listing = {r["path"]: r["is_dir"] for r in read_input(spark, folder, "source_listing").collect()}

    def to_regex(glob):
        out, depth = "", 0
        for ch in glob:
            if ch == "*":
                out += "[^/]*"
            elif ch == "?":
                out += "[^/]"
            elif ch == "{":
                out, depth = out + "(?:", depth + 1
            elif ch == "}":
                out, depth = out + ")", depth - 1
            elif ch == "," and depth:
                out += "|"
            else:
                out += re.escape(ch)
        return re.compile(out + r"\Z")

    expected = set()
    for run in read_input(spark, folder, "load_runs").collect():
        items, depth, current = [], 0, ""
        for ch in run["source"]:
            if ch == "," and depth == 0:
                items.append(current)
                current = ""
                continue
            depth += (ch == "{") - (ch == "}")
            current += ch
        items.append(current)
        for pattern in {i.strip(" \t") for i in items} - {""}:
            hits = [p for p in listing if to_regex(pattern).match(p)]
            for p in hits:
                expected.add((run["run_id"], pattern, p, listing[p]))
            if not hits and not re.search(r"[*?{]", pattern):
                expected.add((run["run_id"], pattern, None, None))
    got = {tuple(r) for r in landing.source_manifest(spark, folder).collect()}
    assert got == expected
