"""Near-duplicate documents by exact comparison of SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most of a text's three-word
runs have it set in their hash.  Documents are linked when their fingerprints
differ in at most ``radius`` bits, and groups are the connected components.

Equal fingerprints are merged first.  The rest are compared exactly, in
tiles: a tile holds the fingerprints with the same population count in each
quarter.  Flipping one bit changes one of these counts by one, so tiles whose
counts differ by more than the radius in total hold no links and never meet.
Within a tile all bits are compared with numpy, and only a spanning forest of
the links leaves the task, however large a group of near copies is.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import staged
from triplane.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

_QUARTERS = 4
# Comparisons held in memory at once, and fingerprint copies per task (about).
_MATRIX = 1 << 22
_ROWS_PER_TASK = 200_000
_RUN = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(size, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size]]).tolist()
    ends = (ends[size - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(ends), _RUN):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k:k + _RUN], ends[k:k + _RUN])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every row."""

    def compute(batches):
        for batch in batches:
            bits = [fingerprint(t.as_py(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked members; a label is the group's first member."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while not np.array_equal(further := label[label], label):
            label = further


def tile_links(bits: np.ndarray, home: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between a tile's own fingerprints and
    all fingerprints brought to it, as two arrays of positions."""
    label = np.arange(len(bits))
    own = np.flatnonzero(home)
    rows = max(1, _MATRIX // max(1, len(bits)))
    for k in range(0, len(own), rows):
        near = np.bitwise_count(bits[own[k:k + rows], None] ^ bits[None, :]) <= radius
        a, b = np.nonzero(near)
        label = _merge(label, own[k + a], b)
    linked = np.flatnonzero(label != np.arange(len(bits)))
    return linked, label[linked]


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest id of the document's group) of every row.

    Texts that are null or have no words share the fingerprint zero and are
    linked like others.  Rows that repeat are each returned.  A group in
    which no row has an id has a null ``component_id``.  Long texts are read
    whole.  Other columns of ``documents`` are not read.  An empty table gives an
    empty result.
    """
    marked = staged(fingerprints(documents, size), "fingerprints")
    distinct = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")

    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(_QUARTERS)]
    base = 17 + 2 * radius
    moves = [sum(m * base**k for k, m in enumerate(move))
             for move in product(range(-radius, radius + 1), repeat=_QUARTERS) if sum(map(abs, move)) <= radius]
    tile = sum(((q + radius) * base**k for k, q in enumerate(quarters)), F.lit(0))
    # Of two tiles that may hold a link, the one with the larger number compares them.
    copies = distinct.filter("node is not null").select(tile.alias("own"), "bits", "node").select(
        F.explode(F.array(*[F.lit(m) for m in sorted(moves) if m >= 0])).alias("move"), "own", "bits", "node")
    copies = copies.select((F.col("own") + F.col("move")).alias("tile"), (F.col("move") == 0).alias("home"),
                           "bits", "node")
    groups = max(1, distinct.count() * len(moves) // 2 // _ROWS_PER_TASK) * 8
    dealt = copies.withColumn("task", F.pmod(F.xxhash64("tile"), F.lit(groups)).cast("int"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tiles = table.column("tile").to_numpy()
        bits = table.column("bits").to_numpy().view(np.uint64)
        home, node = table.column("home").to_numpy(), table.column("node").to_numpy()
        limits = np.flatnonzero(np.diff(tiles, prepend=-1, append=-1))
        found = [np.zeros((0, 2), np.int64)]
        for low, high in zip(limits[:-1], limits[1:]):
            if high - low > 1 and home[low:high].any():
                a, b = tile_links(bits[low:high], home[low:high], radius)
                found.append(np.column_stack([node[low + a], node[low + b]]))
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    groups_of = connected_components(dealt.groupBy("task").applyInArrow(compare, "a long, b long"))
    named = distinct.join(groups_of, distinct["node"] == groups_of["node"], "left").select(
        "bits", F.coalesce("component", distinct["node"]).alias("component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Documents, unchanged, without those that have a near duplicate of
    smaller id.  Rows without an id stay; rows that share an id stay or go
    together."""
    later = near_duplicates(documents, size, radius).filter("doc_id != component_id").select(
        F.col("doc_id").alias("later_id")).distinct()
    return documents.join(later, documents["doc_id"] == later["later_id"], "left_anti")
