"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest sequence, and the
pieces are packed by best fit, longest first: a piece goes to the open
sequence where it leaves the least room.  If it fits none, a new sequence is
opened in the length that costs least for each token it can be expected to
hold.  At the end every sequence shrinks to the shortest permitted length
that holds its contents.

Only ids and lengths take part.  They are dealt evenly into groups of bounded
size by a hash, and each group is packed on its own; all a group can waste
besides is its last few open sequences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import staged

# Permitted sequence lengths in tokens.
CAPACITIES = (2_048, 4_096, 8_192, 16_384)
# What a sequence costs besides its tokens, and the length at which attention
# costs as much as all other work on a token.
SEQUENCE_OVERHEAD = 64
ATTENTION_LENGTH = 24_576
# Pieces packed together in one task.
PIECES_PER_GROUP = 50_000


def byte_tokens(text: Column) -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.octet_length(text) + 1


def sequence_cost(size: int) -> float:
    """The work of training on one sequence, in tokens of a very short one."""
    return SEQUENCE_OVERHEAD + size + size * size / ATTENTION_LENGTH


def _best_fit(lengths: np.ndarray, sizes: list[int],
              preferred: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack into new sequences of the ``preferred`` length, or of the one that
    costs least each time."""
    cost = [sequence_cost(size) for size in sizes]
    order = np.argsort(-lengths, kind="stable")
    falling = (-lengths[order]).tolist()
    total = [0, *lengths[order].cumsum().tolist()]
    bin_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    size: list[int] = []
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set while some sequence has room r

    def contents(held: int, capacity: int, after: int) -> int:
        """What a new sequence would hold with the longest pieces to come that fit."""
        while (after := bisect_left(falling, held - capacity, after)) < len(falling):
            until = bisect_right(total, total[after] + capacity - held, after) - 1
            held, after = held + total[until] - total[after], until
        return held

    def price(capacity: int, need: int, after: int) -> float:
        held = contents(need, capacity, after)
        return cost[bisect_left(sizes, held)] / held

    for number_of_piece, at in enumerate(order.tolist()):
        need = -falling[number_of_piece]
        fitting = open_rooms >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            allowed = sizes[bisect_left(sizes, max(need, preferred or 0)):]
            free = allowed[0] if preferred else min(allowed, key=lambda c: price(c, need, number_of_piece + 1))
            number = len(room)
            room.append(free)
            size.append(free)
        bin_of[at], offset[at] = number, size[number] - free
        room[number] = free = free - need
        by_room.setdefault(free, []).append(number)
        open_rooms |= 1 << free
    used = np.array(size, np.int64) - np.array(room, np.int64)
    return bin_of, offset, np.array(sizes)[np.searchsorted(sizes, used)]


def pack_lengths(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, and each sequence's length."""
    sizes = sorted(capacities)
    plans = [_best_fit(lengths, sizes, preferred) for preferred in (None, *sizes)]
    return min(plans, key=lambda plan: sum(map(sequence_cost, plan[2].tolist())))


def pack(documents: DataFrame, tokens: Column | None = None, capacities: tuple[int, ...] = CAPACITIES,
         pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Where each piece of each document goes.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and
    ``length`` within the document's tokens, ``sequence_id``, ``offset``
    within the sequence, and the sequence's ``capacity``.  ``tokens`` is the
    number of tokens of a row, by default that of a byte-level model.  A null
    or empty text is one piece holding its end mark; a null or non-positive
    number of tokens gives no piece.  Texts longer than the longest sequence are
    cut into several pieces.  Repeated rows are packed each.  An empty table
    gives an empty result.
    """
    largest = max(capacities)
    if tokens is None:
        tokens = byte_tokens(F.coalesce(F.col("text"), F.lit("")))
    sized = documents.select(F.col("doc_id").cast("long"), tokens.cast("long").alias("tokens")).filter("tokens > 0")
    # Written once, so that a repeated task finds the same numbers.
    sized = staged(sized.withColumn("number", F.monotonically_increasing_id()), "packing-lengths")
    pieces = sized.select("number", "doc_id", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / largest))).alias("piece"))
    pieces = pieces.select("number", "doc_id", "piece", (F.col("piece") * largest).alias("start"), F.least(
        F.lit(largest).cast("long"), F.col("tokens") - F.col("piece") * largest).alias("length"))
    total = sized.agg(F.sum(F.ceil(F.col("tokens") / largest))).first()[0] or 0
    groups = max(1, -(-total // pieces_per_group))
    # Rows have numbers of their own, so repeated ones spread too.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("number", "piece"), F.lit(groups))).drop("number")

    def pack_group(table: pa.Table) -> pa.Table:
        order = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
        number, offset, capacity = pack_lengths(order.column("length").to_numpy(), capacities)
        first = order.column("group")[0].as_py() << 32
        return order.drop_columns(["group"]).append_column("sequence_id", pa.array(first + number)).append_column(
            "offset", pa.array(offset)).append_column("capacity", pa.array(capacity[number]))

    return dealt.groupBy("group").applyInArrow(
        pack_group, "doc_id long, piece long, start long, length long, sequence_id long, offset long, capacity long")
