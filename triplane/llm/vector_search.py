"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted by length and cut into buckets of a few thousand.  A first
pass over the longest ones gives every query a score that its k-th best
answer cannot fall below.  For a bucket this turns into a local bound on the
cosine: a query skips the bucket if even a parallel vector of its longest
length would fall short.  Otherwise it prunes the candidates: by length if
the bound is loose; by coordinates if it is tight, where the product over the
query's largest coordinates plus the most that the others can add must reach
the score.  What remains is verified by whole products.

Queries come in blocks.  A task compares one block with one bucket, so its
memory is bounded whatever the number of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from triplane.llm.common import staged

SCALE = 1_024
# A bucket holds up to two to this power of vectors, a block about so many queries.
BUCKET_BITS = 12
QUERIES_PER_BLOCK = 1_024
# From this cosine on, coordinates prune better than lengths.
TIGHT = 0.5
COORDINATES = 8


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, the components ``v`` as floor(scale * x), and their length.

    Vectors that are null or hold a null or non-finite component are left
    out.  Of rows with the same id one stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter("vec_id is not null and embedding is not null").filter(finite)
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.select(F.col("vec_id").cast("long"), parts.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
    return rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return matrix


def _width(column: pa.ChunkedArray) -> int:
    return int(np.diff(column.combine_chunks().offsets.to_numpy()).max(initial=0))


def _reaches(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray:
    """Candidates that can reach a score, judged by the query's largest coordinates."""
    seen = np.argsort(-np.abs(query))[:COORDINATES]
    rest = np.sqrt(max(0.0, query @ query - query[seen] @ query[seen]))
    part = vectors[:, seen]
    others = np.sqrt(np.maximum(0, lengths**2 - (part**2).sum(1)))
    return np.flatnonzero(part @ query[seen] + rest * others >= least)


def best_in_bucket(queries: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    """Each query's k best candidates among those of one bucket that can
    reach the query's ``least`` score."""
    width = max(_width(queries.column("v")), _width(bucket.column("v")))
    bucket = bucket.sort_by([("length", "descending"), ("vec_id", "ascending")])
    vectors, wanted = _matrix(bucket.column("v"), width), _matrix(queries.column("v"), width)
    ids, lengths = bucket.column("vec_id").to_numpy(), bucket.column("length").to_numpy()
    own, norm = queries.column("vec_id").to_numpy(), queries.column("length").to_numpy()
    # A little slack, so that rounding never prunes a candidate that ties.
    least = queries.column("least").to_numpy()
    least = least - np.abs(least) * 1e-9 - 1e-3
    longest = lengths.max(initial=0)
    whole = norm.max(initial=0) * longest >= 2**53  # beyond this, doubles are not exact
    found = []
    for q in range(len(own)):
        reach = norm[q] * longest
        if least[q] > reach:
            continue
        if least[q] > 0 and least[q] / reach > TIGHT:
            near = _reaches(wanted[q], vectors, lengths, least[q])
        else:
            near = np.arange(np.searchsorted(-lengths * norm[q], -least[q], side="right") if least[q] > 0
                             else len(ids))
        near = near[ids[near] != own[q]]
        if whole:
            exact = [sum(int(a) * int(b) for a, b in zip(vectors[c], wanted[q])) for c in near]
            score = np.array([min(max(s, -2**63), 2**63 - 1) for s in exact], np.int64)
        else:
            score = (vectors[near] @ wanted[q]).astype(np.int64)
        if len(near) > k:
            edge = np.partition(score, len(score) - k)[len(score) - k]
            near, score = near[score >= edge], score[score >= edge]
        best = np.lexsort([ids[near], -score])[:k]
        found.append((np.full(len(best), own[q]), ids[near[best]], score[best]))
    columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in zip(*found)] or [np.zeros(0, int)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _search(queries: DataFrame, buckets: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The best candidates of each query in the buckets its block is paired with."""
    left = queries.join(pairs, "block").select("block", "bucket", "vec_id", "v", "length", "least")
    right = buckets.join(pairs, "bucket").select(F.col("block").alias("to_block"), F.col("bucket").alias("to_bucket"),
                                                 "vec_id", "v", "length")
    found = left.groupBy("block", "bucket").cogroup(right.groupBy("to_block", "to_bucket")).applyInArrow(
        lambda q, c: best_in_bucket(q, c, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    best other vectors for each vector that is a query.

    Scores are inner products of the components floor(scale * x), kept within
    the range of a long; ties go to the smaller id.  Vectors that are null or
    hold a null or non-finite component take no part.  Of vectors of unequal
    size the shorter one counts as ending in zeros.  Rows that share an id
    count once.  Other columns are not read.  An empty table gives an empty result.
    """
    rows = whole_numbers(vectors, scale)
    order = [F.desc("length"), F.col("vec_id")]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    buckets = staged(sorted_rows.withColumn("bucket", F.shiftright(F.monotonically_increasing_id(), BUCKET_BITS)),
                     "vector-buckets")
    limits = staged(buckets.groupBy("bucket").agg(F.max("length").alias("longest")), "vector-bucket-lengths")
    first = limits.orderBy(F.desc("longest"), "bucket").limit(1).select("bucket")

    queries = buckets.filter(is_query).drop("bucket")
    number = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    queries = staged(queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias("block"),
                                    F.lit(float("-inf")).alias("least")), "queries")
    blocks = queries.select("block").distinct()
    start = _search(queries, buckets, blocks.join(first, F.lit(True)), k)
    least = start.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"),
                                                    F.col("score").cast("double").alias("least"))
    queries = queries.drop("least").join(least, "vec_id", "left").fillna(float("-inf"), ["least"])
    queries = staged(queries, "queries")

    # A block skips the buckets that none of its queries can use.
    needs = queries.groupBy("block").agg(F.min(F.col("least") / F.greatest("length", F.lit(1e-9))).alias("needs"))
    pairs = needs.join(limits, F.col("longest") * (1 + 1e-9) + 1e-3 >= F.col("needs")).select("block", "bucket")
    return _search(queries, buckets, staged(pairs, "query-bucket-pairs"), k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score")
