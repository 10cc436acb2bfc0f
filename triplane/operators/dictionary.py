"""Looking up tokens in the dictionary of an index instead of its postings.

A dictionary has one row for each (field, token).  Prefixes and misspelt words
are turned into the tokens they stand for there; only these tokens' postings are
read afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.session import ensure_workers_import

# Prefixes meet tokens by at most this many characters before they are compared whole.
_JOINED_LENGTH = 24
# Misspelt words are looked up by their first characters, with up to two left out.
_START = 7


def expand_prefixes(dictionary: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefixes`` (with ``field`` and ``prefix``) joined with every ``token``
    of the field that starts so."""
    longest = F.least(F.length("token"), F.lit(_JOINED_LENGTH))
    starts = dictionary.select("field", "token", F.explode(F.sequence(F.lit(0), longest)).alias("n"))
    starts = starts.select("field", "token", F.left("token", "n").alias("start"))
    asked = prefixes.withColumn("start", F.left("prefix", F.lit(_JOINED_LENGTH)))
    return starts.join(asked, ["field", "start"]).filter(F.col("token").startswith(F.col("prefix"))).drop("start")


def shortened(token: Column, most: int = 2) -> Column:
    """The first characters of a token, whole and with up to ``most`` left out.

    Two tokens that are ``most`` edits apart have one of these in common: each
    edit within the start asks for one character less in either of them.
    """
    found = F.array(F.left(token, F.lit(_START)))
    for _ in range(most):
        fewer = F.flatten(F.transform(found, lambda word: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
            lambda k: F.concat(F.left(word, k - 1), F.substring(word, k + 1, F.lit(_START))))))
        found = F.array_distinct(F.concat(found, fewer))
    return found


def _typing_distance(one: str, other: str, most: int) -> int:
    """Insertions, deletions, replacements and swaps of neighbours that turn one
    word into the other, no character edited twice; ``most`` + 1 if more."""
    before: list[int] = []
    last = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row = [i]
        for j, b in enumerate(other, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
            if i > 1 and j > 1 and a == other[j - 2] and b == one[i - 2]:
                row[j] = min(row[j], before[j - 2] + 1)
        if min(row) > most and min(last) > most:
            return most + 1
        before, last = last, row
    return min(last[-1], most + 1)


def allowed_edits(token: Column) -> Column:
    """Typing errors forgiven in a word: none in very short ones, at most two."""
    return F.when(F.length(token) < 3, 0).when(F.length(token) < 6, 1).otherwise(2)


def expand_misspelt(dictionary: DataFrame, words: DataFrame) -> DataFrame:
    """``words`` (with ``field`` and ``word``) joined with every ``token`` of the
    field within the typing errors forgiven, and their number (``edits``)."""
    ensure_workers_import(words.sparkSession)

    @F.pandas_udf("int")
    def distance(one: pd.Series, other: pd.Series, most: pd.Series) -> pd.Series:
        return pd.Series([_typing_distance(*row) for row in zip(one, other, most)], dtype="int32")

    most = allowed_edits(F.col("word"))
    asked = words.select("field", "word").distinct().withColumn("key", F.explode(shortened(F.col("word"))))
    known = dictionary.select("field", "token", F.explode(shortened(F.col("token"))).alias("key"))
    pairs = known.join(asked, ["field", "key"]).filter(
        F.abs(F.length("token") - F.length("word")) <= most).select("field", "word", "token").distinct()
    found = pairs.withColumn("edits", distance("word", "token", most.cast("int"))).filter(F.col("edits") <= most)
    return words.join(found, ["field", "word"])
