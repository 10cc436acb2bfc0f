"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes.  Sorted by where they start, their tokens
fall into groups: a new group begins where a token starts at or after the
furthest end so far, which is where tokens of both end.  Within a group every
pair of tokens that share bytes is found, and those that end together are
linked.  How often an id pair is linked in the whole corpus tells which token
of one vocabulary stands for which of the other.

Texts are tokenized once.  The counts of the most frequent pairs, a bounded
number, are sent to all tasks; links of other pairs are joined with their
counts, which spreads evenly since none of them is frequent.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import row_slices, share, staged

# Id pairs whose counts every task holds.
FREQUENT_PAIRS = 500_000
# How byte-level tokenizers part a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SHIFT = 32
# Text aligned at once; lists of tokens take some hundred times their bytes.
_TEXT_BYTES = 1 << 18


def byte_level_vocabulary(entries: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.  Its entries write
    visible Latin-1 characters as themselves, and the other bytes, in order,
    as the characters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    value = {chr(b): b for b in shown}
    value |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    found = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        found[number] = bytes(value[c] for c in entry)
    return found


def piece_vocabulary(processor) -> list[bytes]:
    """The bytes of each id of a piece vocabulary with byte fallback."""
    ids = range(processor.get_piece_size())
    return [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
            else processor.id_to_piece(i).replace("▁", " ").encode() for i in ids]


def token_groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group number of each token: groups break where a token starts at or
    after the end of all that start before it."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    return group


def overlapping_pairs(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all tokens of A and B that share bytes.  Both cut the same
    bytes without gaps, so their ends tell everything."""
    a_start, b_start = np.append(0, a_end[:-1]), np.append(0, b_end[:-1])
    first = np.searchsorted(b_end, a_start, side="right")
    many = np.searchsorted(b_start, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_end)), many)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)


class Tokenizers:
    """The two tokenizers, as files' contents and vocabularies in bytes."""

    def __init__(self, folder: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model"):
        from sentencepiece import SentencePieceProcessor

        with open(os.path.join(folder, byte_level), encoding="utf-8") as file:
            known = json.load(file)
        with open(os.path.join(folder, pieces), "rb") as file:
            self.pieces = file.read()
        # Special tokens stand for no text.
        special = {token["content"] for token in known["added_tokens"]}
        a = {entry: number for entry, number in known["model"]["vocab"].items() if entry not in special}
        self.bytes = [byte_level_vocabulary(a), piece_vocabulary(SentencePieceProcessor(model_proto=self.pieces))]
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in self.bytes]

    def load(self) -> None:
        """Make the tokenizers ready in the process that runs them."""
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # Ids of a byte-level vocabulary follow the order of its merges.
        self.a = Encoding("byte-level", pat_str=WORDS, special_tokens={}, mergeable_ranks={
            token: number for number, token in enumerate(self.bytes[0])})
        self.b = SentencePieceProcessor(model_proto=self.pieces)
        # How an id is written before each kind of separator.
        self.written = [np.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(len(tokens))], object)
                        for tokens in self.bytes]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids by both tokenizers; none where they don't give the text back."""
        a = [self.a.encode_ordinary(" " + text) for text in texts]
        found = []
        for text, *ids in zip(texts, a, self.b.encode(texts, num_threads=1)):
            whole = (" " + text).encode()
            same = text and all(b"".join(map(known.__getitem__, i)) == whole for known, i in zip(self.bytes, ids))
            found.append(tuple(ids) if same else ([], []))
        return found


def align(tokenizers: Tokenizers, texts: list[str]) -> dict[str, list]:
    """Counts, digest of the groups and links of every text."""
    encoded = tokenizers.encode(texts)
    n = np.array([[len(ids) for ids in pair] for pair in encoded], np.int64).reshape(-1, 2)
    a, b = (np.fromiter((i for pair in encoded for i in pair[side]), np.int64, n[:, side].sum()) for side in (0, 1))
    # Texts follow each other without gaps, and all tokens of a text end where it ends.
    ends = [np.cumsum(size[ids]) for size, ids in zip(tokenizers.sizes, (a, b))]
    starts = [end - size[ids] for end, size, ids in zip(ends, tokenizers.sizes, (a, b))]
    group = token_groups(np.concatenate(starts), np.concatenate(ends))
    one, two = overlapping_pairs(*ends)
    together = ends[0][one] == ends[1][two]
    one, two = one[together], two[together]
    links = (a[one] << _SHIFT) | b[two]

    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((side, group))  # stable, so tokens of a side stay in place
    last_of_side = np.append((np.diff(side[order]) != 0) | (np.diff(group[order]) != 0), True)
    mark = np.where(last_of_side, 1 + side[order], 0)
    limits = np.append(0, n.sum(1).cumsum())
    mark[limits[1:][n.sum(1) > 0] - 1] = 3
    ids = np.concatenate([a, b])[order]
    words = np.empty(len(ids), object)
    for k in (0, 1):
        mine = side[order] == k
        words[mine] = tokenizers.written[k][mark[mine] * len(tokenizers.bytes[k]) + ids[mine]]
    words = words.tolist()
    first_a = np.append(0, n[:, 0].cumsum())
    per_text = np.searchsorted(one, first_a)
    groups = np.append(0, np.cumsum(mark >= 2))[limits]
    return {"n_a": n[:, 0], "n_b": n[:, 1], "n_groups": np.diff(groups), "n_links": np.diff(per_text),
            "groups_sha256": [sha256("".join(words[i:j]).encode()).hexdigest() if j > i else ""
                              for i, j in zip(limits, limits[1:])],
            "links": pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.array(links))}


def align_tokens(documents: DataFrame, tokenizers: Tokenizers, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of both tokenizers match in every row.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links whose id pair is the most frequent of its second
    id, ties included), ``count_sum`` (the corpus-wide counts of the links' id
    pairs, added up) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer doesn't give back byte by
    byte, has no tokens: all numbers are 0 and the digest is empty.  Repeated
    rows are each returned and counted.  Each text is tokenized whole, so the
    longest one sets the memory a task needs.  Other columns are not read.  An
    empty table gives an empty result.
    """
    ready = share(documents.sparkSession, tokenizers)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = ready()
        both.load()
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for i, j in row_slices(np.append(0, np.cumsum([len(text) for text in texts])), _TEXT_BYTES):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")[i:j], **align(both, texts[i:j])})

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>")
    # Written once, so that a repeated task finds the same numbers.
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "token-links")
    pairs = staged(rows.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    second = F.col("pair").bitwiseAND((1 << _SHIFT) - 1)
    most = pairs.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    pairs = staged(pairs.join(most, second == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "pairs")

    frequent = pairs.orderBy(F.desc("n"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    known = share(documents.sparkSession, [frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known()
        for batch in batches:
            lists = batch.column("links")
            links, limits = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            at = np.minimum(np.searchsorted(pair, links), max(0, len(pair) - 1))
            found = pair[at] == links if len(pair) else np.zeros(len(links), bool)
            sums = [np.diff(np.append(0, np.cumsum(np.where(found, values[at], 0) if len(pair) else 0 * links))[limits])
                    for values in (best, n)]
            left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~found))[limits], pa.int32()),
                                            pa.array(links[~found]))
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in batch.schema.names if c != "links"},
                "n_best": sums[0], "count_sum": sums[1], "rare": left})

    whole = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    rows = staged(rows.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links").mapInArrow(
        counted, whole + "n_best long, count_sum long, rare array<long>"), "token-counts")
    rare = rows.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row").agg(
        F.sum("best").alias("more_best"), F.sum("n").alias("more"))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
