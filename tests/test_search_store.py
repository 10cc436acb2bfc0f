"""The search store: segments, blocks that are never read, misspelt words."""

import datetime
import functools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triplane.operators import blocks, dictionary, search
from triplane.operators import documents as docs
from triplane.plans import search as search_plans
from triplane.plans import search_store as stores
from triplane.plans.segments import Segment, Segments, published_segments, to_merge
from triplane.session import scratch_path

QUERY_SCHEMA = ("query_id bigint, subject string, query string, property string, highlight boolean, "
                "max_docs int, clauses array<struct<occur string, kind string, text string>>")
LOG_SCHEMA = ("op_id bigint, issued_at timestamp, op string, doc_id string, uri string, context string, "
              "props map<string,array<string>>, version bigint, contexts array<string>")
WORDS = ["river", "rivet", "stone", "stony", "bridge", "abridge", "mill", "milk", "ford", "north", "harbour", "x1", "été"]


def text(draw, most=12):
    return " ".join(draw.choices(WORDS, weights=range(len(WORDS), 0, -1), k=draw.randint(1, most)))


def document(draw, k):
    props = {"name": [text(draw, 4)], "note": [text(draw), text(draw)]}
    return f"d{k}", f"d{k}", "g" if k % 3 else None, [v for name in sorted(props) for v in props[name]], props, 1


@pytest.fixture(scope="module")
def store(spark):
    """A store of 300 documents, changed twice, and its documents now."""
    draw = random.Random(1)
    path = scratch_path(spark, "store-test")
    stores.create_store(spark, path, spark.createDataFrame([document(draw, k) for k in range(300)], docs.DOC_SCHEMA))
    for day in (1, 2):
        when = datetime.datetime(2026, 1, day)
        log = [(day * 100 + k, when, "put", f"d{k}", f"d{k}", None, {"name": [text(draw)]}, None, None)
               for k in draw.sample(range(310), 5 * day)]
        log += [(day * 100 + 50, when, "delete", "d299" if day == 1 else "d298", None, None, None, 1, None),
                (day * 100 + 51, when, "merge", "d7", "d7", "g", {"note": ["harbour"]}, None, None)]
        stores.change_documents(spark, path, spark.createDataFrame(log, LOG_SCHEMA))
    return path


def rows(frame):
    return sorted([tuple(round(x, 9) if isinstance(x, float) else tuple(x) if isinstance(x, list) else x for x in r)
                   for r in frame.collect()], key=str)


def test_segments_merge_by_size():
    sizes = [Segment(1, 1, 1_000), Segment(2, 2, 30), Segment(3, 3, 10)]
    assert to_merge(sizes) == []
    assert to_merge([*sizes, Segment(4, 4, 9)]) == []
    assert to_merge([*sizes, Segment(4, 4, 20)]) == [*sizes[1:], Segment(4, 4, 20)]
    assert to_merge(sizes[:1]) == [] and to_merge([]) == []


def test_changes_write_their_own_documents_only(spark, store):
    first, *later = published_segments(spark, store)
    assert first == Segment(1, 1, 300) and len(later) == 1
    assert 12 <= later[0].size <= 19 and later[0].since == 2  # both changes, merged
    part = Segments(spark, store)
    written = part.rows("postings").filter(F.col("load") > 1).select("doc_id").distinct().count()
    assert written == later[0].size


def test_the_store_equals_a_fresh_index(spark, store):
    part = Segments(spark, store)
    now = part.live("docs")
    fresh = search_plans.stage_index(spark, now)
    assert rows(part.live("postings").select("token", "doc_id", "field", "value_no", "positions")) == rows(
        search.text_postings(now))
    counts = search.token_stats(fresh.postings, fresh.lengths).select("field", "token", "docs", "occurrences")
    assert rows(part.totals("token_counts", ["field", "token"]).select(*counts.columns)) == rows(counts)
    queries = spark.createDataFrame([
        (1, None, "river STONE", None, False, 3, None), (2, None, "mill", None, True, 5, None),
        (3, None, "ford harbour", "note", True, 0, None), (4, "d7", "harbour", None, True, 2, None),
        (5, None, "", None, True, 4, [("must", "prefix", "ri"), ("must_not", "term", "ford")]),
        (6, None, "", "name", False, 4, [("should", "phrase", "river river"), ("should", "prefix", "")]),
        (7, None, "nowhere", None, False, 5, None), (8, None, "river", "no such field", False, 5, None)], QUERY_SCHEMA)
    assert rows(stores.answer_texts(part, queries)) == rows(
        search_plans.answers(fresh, queries, search_plans.batch_hits(fresh, queries)))


def test_weak_blocks_are_never_read(spark):
    draw = random.Random(2)
    table = [(f"d{k}", f"d{k}", None, [("river " * draw.choice([1, 1, 1, 9])) + ("rare " if k % 90 == 0 else "")
                                       + "word " * draw.randint(1, 60)], {}, 1) for k in range(900)]
    frame = spark.createDataFrame(table, docs.DOC_SCHEMA)
    index = search_plans.stage_index(spark, frame)
    made = blocks.posting_blocks(index.postings, index.lengths, size=20).withColumn("load", F.lit(1)).cache()
    queries = spark.createDataFrame([(1, None, "river", None, False, 5, None), (2, None, "river rare", None, False, 5, None),
                                     (3, None, "river", None, False, 0, None)], QUERY_SCHEMA)
    fields = index.stats.select("field", F.col("N").alias("field_docs"), (F.col("N") * F.col("avgdl")).alias("field_tokens"))
    tokens = search.token_stats(index.postings, index.lengths)
    wanted = blocks.wanted_tokens(queries, search.search_field(queries), tokens, fields)

    def live(rows):
        return rows.drop("load")

    bounded = blocks.bounded_blocks(made, wanted)
    bars = blocks.score_bars(blocks.block_scores(made, blocks.strongest_blocks(bounded), live), wanted)
    chosen = blocks.surviving_blocks(bounded, bars)
    read, all_blocks = (Counter(r["query_id"] for r in b.select("query_id").collect()) for b in (chosen, bounded))
    assert read[1] < all_blocks[1] / 4 and read[2] <= all_blocks[2] and read[3] == all_blocks[3]
    hits = blocks.over_bar(blocks.block_scores(made, chosen, live), bars)
    full = search.scored_search(index, queries, True, False)
    assert rows(search_plans.ranked(hits, queries).select("query_id", "rank", "doc_id", "score")) == rows(
        search_plans.ranked(full, queries).select("query_id", "rank", "doc_id", "score"))


@functools.cache
def edits(one, other):
    """Typing errors between two words, by cases."""
    if not one or not other:
        return len(one) + len(other)
    ways = [edits(one[1:], other) + 1, edits(one, other[1:]) + 1, edits(one[1:], other[1:]) + (one[0] != other[0])]
    if len(one) > 1 and len(other) > 1 and one[0] == other[1] and one[1] == other[0]:
        ways.append(edits(one[2:], other[2:]) + 1)
    return min(ways)


def test_misspelt_words_meet_all_tokens_near_them(spark):
    draw = random.Random(4)
    known = sorted({"".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(400)})
    asked = sorted({"".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(60)})
    tokens = spark.createDataFrame([("f", t) for t in known], "field string, token string")
    words = spark.createDataFrame([("f", w) for w in asked], "field string, word string")
    want = {(w, t, edits(w, t)) for w in asked for t in known if edits(w, t) <= (0 if len(w) < 3 else 1 if len(w) < 6 else 2)}
    got = [(r["word"], r["token"], r["edits"]) for r in dictionary.expand_misspelt(tokens, words).collect()]
    assert set(got) == want and len(got) == len(want)


def test_misspelt_requests_against_plain_scores(spark, store):
    table = {r["doc_id"]: [re.findall(r"\w+", v.lower()) for v in r["text"]] for r in Segments(spark, store).live("docs").collect()}
    texts = {d: [t for value in values for t in value] for d, values in table.items()}
    average = sum(map(len, texts.values())) / len(texts)
    holding = Counter(t for words in texts.values() for t in set(words))
    want = {}
    for number, query in enumerate(("rievr", "brigde stoen x1", "milk")):
        scores = Counter()
        for doc, words in texts.items():
            for word in query.split():
                best = 0
                for token in set(words):
                    d = edits(word, token)
                    if d <= (0 if len(word) < 3 else 1 if len(word) < 6 else 2):
                        tf, df = words.count(token), holding[token]
                        weight = math.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
                        score = weight * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / average))
                        best = max(best, score * (1 - d / min(len(word), len(token))))
                scores[doc] += best
        best = sorted((-float(f"{s:.8e}"), d) for d, s in scores.items() if s > 0)[:20]
        want |= {(number, rank): (d, pytest.approx(-s)) for rank, (s, d) in enumerate(best, 1)}
    queries = spark.createDataFrame([(n, None, q, None, False, 20, None) for n, q in enumerate(
        ("rievr", "brigde stoen x1", "milk"))], QUERY_SCHEMA)
    got = {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in stores.search_misspelt(spark, store, queries).collect()}
    assert got == want


def test_prefixes_longer_than_the_join(spark):
    tokens = spark.createDataFrame([("f", "a" * 30 + end) for end in "bc"] + [("f", "ab"), ("g", "ab")], "field string, token string")
    asked = spark.createDataFrame([(1, "f", "a" * 30 + "b"), (2, "f", "a"), (3, "f", "")], "n int, field string, prefix string")
    found = Counter(r["n"] for r in dictionary.expand_prefixes(tokens, asked).collect())
    assert found == {1: 1, 2: 3, 3: 3}
