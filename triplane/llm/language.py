"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte
costs what an arithmetic coder would spend on it: its frequency after the
longest known context, or an escape to the next shorter context and so on.
Statistics are frozen after training, so all costs fit one table and a text's
exact code length in every language is a sum of lookups.  The language that
codes the text shortest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import SLICE_BYTES, flat_utf8, share

SYMBOLS = 128
ORDER = 3
# Bounds of training: documents taken per language (about), and how often a
# context must occur to get a node of its own.
DOCUMENTS_PER_LANGUAGE = 4_000
MIN_CONTEXT_COUNT = 20
UNKNOWN = "und"


def _fold() -> np.ndarray:
    """Bytes as 128 symbols: letter case and digits are folded, blanks are
    symbol 0, and bytes of non-ASCII characters keep six bits and their role."""
    table = np.zeros(256, np.int32)
    for b in range(256):
        if b >= 0xC0:
            table[b] = 32 + b % 32
        elif b >= 0x80:
            table[b] = 64 + b % 64
        elif chr(b).isalpha():
            table[b] = ord(chr(b).lower()) - 96
        elif chr(b).isdigit():
            table[b] = 27
        elif not chr(b).isspace():
            table[b] = 28 + b % 4
    return table


_FOLD = _fold()


def _grams(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> np.ndarray:
    """For each byte in [low, high): its symbol after those of the three bytes
    before it in the same row, as one number."""
    start = max(0, low - ORDER)
    symbols = _FOLD[data[start:high]]
    total = symbols.copy()
    limits = offsets[(offsets >= start) & (offsets < high)] - start
    for k in range(1, ORDER + 1):
        before = np.zeros_like(symbols)
        before[k:] = symbols[:-k]
        for j in range(k):
            before[limits[limits + j < len(before)] + j] = 0
        total += before << (7 * k)
    return total[low - start:]


@dataclass(frozen=True)
class ContextTrees:
    """``state`` maps three symbols to the longest known context; ``bits``
    holds the cost of each symbol after it, per language."""

    languages: list[str]
    state: np.ndarray
    bits: np.ndarray


def build_trees(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray,
                min_count: int = MIN_CONTEXT_COUNT) -> ContextTrees:
    """Trees from counts of four-symbol runs per language number."""
    width = len(languages)
    state = np.zeros(1, np.int32)
    tables = [np.full((1, SYMBOLS, width), np.log2(SYMBOLS))]
    for order in range(ORDER + 1):
        contexts = SYMBOLS**order
        context = (gram >> 7) % contexts
        seen = np.bincount(context, count, contexts)
        kept = np.flatnonzero(seen >= (min_count if order else 0))
        parent = state[np.arange(contexts) % len(state)]
        place = np.full(contexts, -1)
        place[kept] = np.arange(len(kept))
        use = place[context] >= 0
        cell = (place[context[use]] * SYMBOLS + gram[use] % SYMBOLS) * width + language[use]
        n = np.bincount(cell, count[use], len(kept) * SYMBOLS * width).reshape(len(kept), SYMBOLS, width)
        total, distinct = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
        known = np.log2(np.maximum(total + distinct, 1))
        escape = np.where(total > 0, known - np.log2(np.maximum(distinct, 1)), 0)
        shorter = np.concatenate(tables)[parent[kept]]
        base = sum(map(len, tables))
        tables.append(np.where(n > 0, known - np.log2(np.maximum(n, 1)), escape + shorter).astype(np.float32))
        state = parent.copy()
        state[kept] = base + np.arange(len(kept))
    return ContextTrees(languages, state.astype(np.int32), np.concatenate(tables).astype(np.float32))


def train(documents: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextTrees:
    """Learn the trees from ``text`` and ``lang`` of the given documents.

    A language with more documents than the bound gives a sample chosen by a
    hash of the text.  Rows without text or language are passed over.
    """
    rows = documents.select("text", "lang").filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return build_trees([], *[np.zeros(0, np.int64)] * 3)
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, min(1.0, documents_per_language / counts[name]))])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)

    def count_grams(batches):
        for batch in batches:
            data, offsets = flat_utf8(batch.column("text"))
            number = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
            for low in range(0, len(data), SLICE_BYTES):
                high = min(len(data), low + SLICE_BYTES)
                size = np.diff(np.clip(offsets, low, high))
                key = np.repeat(number.astype(np.int64), size) << 28 | _grams(data, offsets, low, high)
                key, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": key, "n": n})

    table = (chosen.mapInArrow(count_grams, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .toArrow())
    key, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    return build_trees(languages, key >> 28, key & ((1 << 28) - 1), n)


def code_lengths(trees: ContextTrees, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each row's text takes in each language, and its bytes."""
    data, offsets = flat_utf8(column)
    total = np.zeros((len(offsets) - 1, len(trees.languages)))
    for low in range(0, len(data), SLICE_BYTES):
        high = min(len(data), low + SLICE_BYTES)
        gram = _grams(data, offsets, low, high)
        cost = trees.bits[trees.state[gram >> 7], gram & (SYMBOLS - 1)]
        ends = np.clip(offsets, low, high) - low
        for k in range(total.shape[1]):
            run = np.concatenate([[0.0], np.cumsum(cost[:, k], dtype=np.float64)])
            total[:, k] += np.diff(run[ends])
    return total, np.diff(offsets)


def _predict(trees: ContextTrees, column: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
    bits, size = code_lengths(trees, column)
    if not trees.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column)), np.zeros(len(column))
    best = bits.argmin(1)
    least = bits.min(1)
    score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names = [trees.languages[b] if known else UNKNOWN for b, known in zip(best, letters)]
    return names, np.where(letters, score, 0.0), least / np.maximum(size, 1)


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` of every row.

    ``score`` is the language's share of probability against the others.  A
    text that is null or has no letter gets ``und`` and score 0.  Rows that
    repeat are each answered; other columns are not read.  Long texts are read
    whole, in slices.  An empty table gives an empty result.
    """
    shared = share(documents.sparkSession, trees)

    def score(batches):
        trees = shared()
        for batch in batches:
            names, score, bits = _predict(trees, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(bits)],
                ["doc_id", "lang_pred", "score", "bits_per_byte"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double, bits_per_byte double")


def keep_known_languages(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """Documents, unchanged, that are written in a known language.

    Rejected are texts that are null or have no letter, and texts that every
    language codes at no less than the plain cost of a symbol.
    """
    shared = share(documents.sparkSession, trees)

    def keep(batches):
        trees = shared()
        for batch in batches:
            names, _, bits = _predict(trees, batch.column("text"))
            known = np.array([name != UNKNOWN for name in names], bool) & (bits < np.log2(SYMBOLS))
            yield batch.filter(pa.array(known))

    return documents.mapInArrow(keep, documents.schema)
