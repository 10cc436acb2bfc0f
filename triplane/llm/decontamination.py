"""Finding test items inside documents by MinHash containment.

Texts are compared by the set of their five-word runs.  A test item is short
and a document long, so the two sets are never alike; what counts is the
share of the item's runs that the document holds.  Items are put in classes
by size.  The MinHash sketch of an item is its smallest run hashes, so many
for its size class that a document which holds the required share of the runs
must hold at least one of the sketch.  Every document is looked up against
the sketches, and each match is then verified on the item's full set.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import flat_utf8, row_slices, share, shingles, staged, words

WORDS = 5
CONTAINMENT = 0.8
# Test items sent to the tasks at once; more items are searched block by block.
ITEMS_PER_BLOCK = 50_000

# Spaces, quotation marks and dashes outside ASCII; they separate words.
_MARKS = r"[\x{A0}\x{AB}\x{BB}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_RESULT = "doc_id long, item_id long, matched long, item_shingles long, containment double"


def _plain(column: pa.Array) -> pa.Array:
    """Texts with letters lower-cased and typographic marks as blanks."""
    return pc.replace_substring_regex(pc.utf8_lower(column), _MARKS, " ")


def _shingle_sets(column: pa.Array, sizes: list[int]):
    """For runs of rows: row numbers and hashes of all word runs of each size."""
    data, offsets = flat_utf8(_plain(column))
    for first, last in row_slices(offsets):
        limits = offsets[first:last + 1] - offsets[first]
        start, _, word = words(data[offsets[first]:offsets[last]], limits)
        row = np.searchsorted(limits, start, side="right") - 1
        for size in sizes:
            runs = shingles(word, size)
            whole = row[:len(runs)] == row[size - 1:]  # both ends in the same text
            yield first, last, size, row[:len(runs)][whole] + first, runs[whole]


class ItemIndex:
    """Sketches and full sets of one block of test items."""

    def __init__(self, items: pa.Table, containment: float):
        data, offsets = flat_utf8(_plain(items.column("text")))
        ids = items.column("id").to_numpy()
        start, _, word = words(data, offsets)
        row = np.searchsorted(offsets, start, side="right") - 1
        ends = np.searchsorted(row, np.arange(len(ids) + 1))
        self.ids, self.count, self.sizes = ids, np.zeros(len(ids), np.int64), set()
        full, sketch = [], []
        for k in range(len(ids)):
            own = word[ends[k]:ends[k + 1]]
            if not len(own):
                continue
            size = min(WORDS, len(own))  # a shorter item is one run of all its words
            runs = np.unique(shingles(own, size))
            self.sizes.add(size)
            self.count[k] = len(runs)
            largest = 1 << int(len(runs) - 1).bit_length()  # upper limit of the size class
            needed = int(np.floor((1 - containment) * largest + 1e-9)) + 1
            full.append((runs, np.full(len(runs), k)))
            sketch.append(runs[:needed])
        self.sketch = np.unique(np.concatenate(sketch)) if sketch else np.zeros(0, np.uint64)
        runs, owner = (np.concatenate(x) for x in zip(*full)) if full else (np.zeros(0, np.uint64), np.zeros(0, int))
        order = np.argsort(runs, kind="stable")
        self.runs, self.owner = runs[order], owner[order]
        # A coarse filter on the lowest bits settles most runs without a search.
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[self.sketch & np.uint64((1 << 20) - 1)] = True

    def _in_sketch(self, runs: np.ndarray) -> np.ndarray:
        found = self.coarse[runs & np.uint64((1 << 20) - 1)]
        near = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(self.sketch, runs[near]), len(self.sketch) - 1)
        found[near] = self.sketch[at] == runs[near]
        return found

    def matches(self, column: pa.Array, containment: float):
        """(row, item position, runs of the item found) of verified matches."""
        rows, held = [], []
        for first, last, _, row, runs in _shingle_sets(column, sorted(self.sizes)):
            if not len(self.sketch):
                break
            marked = np.zeros(last - first, bool)
            marked[row[self._in_sketch(runs)] - first] = True
            use = marked[row - first]
            rows.append(row[use])
            held.append(runs[use])
        if not rows:
            return np.zeros((0, 3), np.int64)
        row, runs = np.concatenate(rows), np.concatenate(held)
        low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, side="right")
        hit = np.flatnonzero(high > low)
        width = (high - low)[hit]
        position = np.repeat(low[hit], width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        # One entry for each run of an item in a row, however often it is repeated.
        pairs = np.unique(np.stack([np.repeat(row[hit], width), position], 1), axis=0)
        pairs[:, 1] = self.owner[pairs[:, 1]]
        found, n = np.unique(pairs, axis=0, return_counts=True)
        enough = n >= containment * self.count[found[:, 1]] - 1e-9
        return np.column_stack([found[enough], n[enough]])


def _item_blocks(items: DataFrame, containment: float, block: int):
    """Broadcast indexes of the distinct test items, one bounded block each."""
    rows = items.select(F.col("item_id").cast("long").alias("id"), "text")
    rows = rows.filter("id is not null and text is not null").distinct()
    blocks = max(1, -(-rows.count() // block))
    if blocks > 1:
        rows = staged(rows, "test-items")
    for k in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k) if blocks > 1 else rows
        yield share(items.sparkSession, ItemIndex(part.toArrow(), containment))


def find_test_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                    block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Each (document, test item) where the document holds at least
    ``containment`` of the item's distinct five-word runs.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are not read.  An item under five words is
    one run of all its words.  Null, empty and wordless texts match nothing.
    Repeated documents are each reported; two items with one id are judged
    apart.  Empty tables give an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def search(shared):
        def run(batches):
            index = shared()
            for batch in batches:
                row, item, n = index.matches(batch.column("text"), containment).T
                size = index.count[item]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(index.ids[item], pa.int64()), pa.array(n),
                     pa.array(size), pa.array(n / np.maximum(size, 1))],
                    ["doc_id", "item_id", "matched", "item_shingles", "containment"])
        return run

    found = [texts.mapInArrow(search(shared), _RESULT) for shared in _item_blocks(items, containment, block)]
    return reduce(DataFrame.unionAll, found)


def drop_contaminated(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                      block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Documents, unchanged, that hold no test item (see ``find_test_items``)."""

    def keep(shared):
        def run(batches):
            index = shared()
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[index.matches(batch.column("text"), containment)[:, 0]] = False
                yield batch.filter(pa.array(clean))
        return run

    for shared in _item_blocks(items, containment, block):
        documents = documents.mapInArrow(keep(shared), documents.schema)
    return documents
