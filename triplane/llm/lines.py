"""Removing repeated and nearly repeated lines across documents.

Lines are compared by their words, without case, digits and punctuation.
Equal lines are merged first.  Two lines are near copies if their word-level
edit similarity is high enough, and of every connected group one occurrence
stays.

Near copies are proposed by SimHash.  The 63-bit fingerprint of a line's words is
cut into eight blocks, and lines that agree in a block and in a long word meet in
a bucket.  The word keeps buckets small, since long words are rare.  Blocks take
turns between two such words, the longest of either half of all words, so that
one edit seldom changes both.  The edit similarity alone decides, but for pairs
whose fingerprints lie so far apart that they can't be alike.

Lines of a bucket are first compared with the few most frequent ones among them,
in larger buckets with those that share a second block.  This joins most near
copies.  Lines of a bucket that are then still in different groups are compared
with each other, so no pair is left out, and a large group of near copies never
meets itself.  All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplane.llm.common import Staging
from triplane.llm.components import connected_components

SIMILARITY = 0.8
BITS = 63
BLOCKS = 8
# Lines with a word similarity of 0.8 hardly ever differ in more bits.
FARTHEST = 20
# Lines of a bucket that all others are compared with first, and the lines it may
# hold before it is parted by a second block for that.
CENTRES = 6
LARGE_BUCKET = 24

# Bits counted side by side in one long, each in a counter of this width.
_COUNTER = 21
_NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_LETTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"


def line_words(line: Column) -> Column:
    """The words of a line: lower-cased runs of letters."""
    return F.array_remove(F.split(F.lower(line), _NOT_LETTERS), "")


def _edits(length: Column, similarity: float) -> Column:
    """How many words may differ between alike lines, the longer of this length."""
    return F.floor(length * (1 - similarity) + 1e-9).cast("int")


def _fingerprinted(lines: DataFrame) -> DataFrame:
    """Replace ``words`` by their number (``length``), the SimHash ``bits``, and
    two long words (``one``, ``two``) as numbers that sort by length.

    A long holds three counters, so 21 sums count all bits, in generated code.
    A line of over a million words gets the fingerprint of a single word.
    """
    ones = sum(1 << k for k in range(0, BITS, _COUNTER))
    keys = [c for c in lines.columns if c != "words"]
    words = F.when(F.size("words") < 1 << (_COUNTER - 1), F.col("words")).otherwise(F.array(F.hex("line")))
    hashed = lines.select(*keys, F.size("words").alias("length"), F.explode(words).alias("word"))
    hashed = hashed.select(*keys, "length", F.xxhash64("word").alias("h"), F.shiftleft(
        F.least(F.octet_length("word"), F.lit(15)).cast("long"), 58).alias("size"))
    rank = F.col("size").bitwiseOR(F.shiftrightunsigned("h", 6))
    half = F.col("h").bitwiseAND(1)
    counts = hashed.groupBy(*keys).agg(
        F.first("length").alias("length"), F.count("*").alias("n"), F.max(F.when(half == 0, rank)).alias("one"),
        F.max(F.when(half == 1, rank)).alias("two"), *[
            F.sum(F.shiftright("h", k).bitwiseAND(F.lit(ones))).alias(f"c{k}") for k in range(_COUNTER)])
    # Adding this to a counter carries into its top bit just if it is over half.
    short = (F.lit((1 << (_COUNTER - 1)) - 1) - F.shiftright("n", 1)) * F.lit(ones)
    bits = [F.shiftleft(F.shiftright(F.col(f"c{k}") + short, _COUNTER - 1).bitwiseAND(F.lit(ones)), k)
            for k in range(_COUNTER)]
    return counts.select(*keys, "length", reduce(Column.bitwiseOR, bits).alias("bits"),
                         F.coalesce("one", "two").alias("one"), F.coalesce("two", "one").alias("two"))


def _block(bits: Column | str, number: Column | int) -> Column:
    """One of the eight blocks of a fingerprint, with its number."""
    number = F.lit(number) if isinstance(number, int) else number
    return F.call_function("shiftright", F.col(bits) if isinstance(bits, str) else bits, number * 8).bitwiseAND(
        255).bitwiseOR(number * 256)


def _spelled(words: Column) -> Column:
    """One character for each word, so that an edit distance counts words.
    With a million characters to choose from, different words hardly ever share one."""
    codes = F.transform(words, lambda w: F.lpad(F.hex(F.xxhash64(w).bitwiseAND(0xFFFFF) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def _lines(documents: DataFrame) -> DataFrame:
    """Every line: its document, place, words and their hash."""
    # The row's hash is taken before the text is cut up, not again for every line.
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
    rows = rows.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    rows = rows.select("doc_id", "row", "place", line_words(F.col("line")).alias("words"))
    return rows.withColumn("line", F.xxhash64("words"))


def _verified(documents: DataFrame, distinct: DataFrame, pairs: DataFrame, similarity: float,
              staging: Staging) -> DataFrame:
    """The pairs (``a``, ``b``) whose lines are alike enough.  The lines' words
    are read from one document each."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("needed")).distinct()
    first = distinct.join(needed, distinct["line"] == needed["needed"]).select("line", "first")
    wanted = staging.write(first.groupBy("first.row").agg(
        F.collect_list(F.struct("first.place", "line")).alias("wanted")), "line-places")
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("text")).join(wanted, "row")
    texts = texts.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    words = line_words(F.element_at("lines", F.col("w.place") + 1))
    spelled = staging.write(texts.select("w.line", _spelled(words).alias("spelled")).dropDuplicates(["line"]), "line-words")
    one = spelled.select(F.col("line").alias("a"), F.col("spelled").alias("one"))
    two = spelled.select(F.col("line").alias("b"), F.col("spelled").alias("two"))
    longest = F.greatest(F.length("one"), F.length("two"))
    compared = pairs.join(one, "a").join(two, "b").withColumn("allowed", _edits(longest, similarity))
    links = staging.write(compared.filter(F.expr("levenshtein(one, two, allowed) >= 0")).select("a", "b"), "line-links")
    staging.drop(wanted, spelled)
    return links


def _near(one: str, two: str, similarity: float) -> Column:
    """Whether length and fingerprint allow two lines to be alike."""
    apart = F.abs(F.col(f"{one}.length") - F.col(f"{two}.length"))
    return (apart <= _edits(F.greatest(f"{one}.length", f"{two}.length"), similarity)) & (
        F.bit_count(F.col(f"{one}.bits").bitwiseXOR(F.col(f"{two}.bits"))) <= FARTHEST)


def _pairs_between_groups(shared: DataFrame, distinct: DataFrame, groups: DataFrame, similarity: float,
                          staging: Staging) -> DataFrame:
    """The pairs (``a``, ``b``) of lines that share a bucket but no group yet.

    Lines outside the largest group of a bucket meet all its lines.  Buckets
    whose lines have all met, or are all in one group, give none.
    """
    crowded = shared.filter(F.col("size") > CENTRES + 1).join(distinct.select("line", "length", "bits"), "line")
    crowded = staging.write(crowded.join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        "key", "line", "length", "bits", F.coalesce("component", "line").alias("group")), "crowded-lines")
    sizes = crowded.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "group"))["group"].alias("largest"),
                                       F.count("*").alias("groups")).filter("groups > 1").drop("groups")
    members = crowded.join(largest, "key")
    own, other = members.filter("group != largest").alias("own"), members.alias("other")
    once = (F.col("other.group") == F.col("other.largest")) | (F.col("own.line") < F.col("other.line"))
    met = own.join(other, (F.col("own.key") == F.col("other.key")) & (F.col("own.group") != F.col("other.group"))
                   & once & _near("own", "other", similarity))
    pairs = staging.write(met.select(F.least("own.line", "other.line").alias("a"), F.greatest(
        "own.line", "other.line").alias("b")).distinct(), "line-pairs")
    staging.drop(crowded)
    return pairs


def line_groups(documents: DataFrame, staging: Staging, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """All occurrences of lines (``doc_id``, ``row``, ``place``, ``line``) and
    the group (``node``, ``component``) of the lines that have near copies."""
    if not 2 / 3 < similarity <= 1:
        raise ValueError("similarity must be over 2/3 and at most 1")
    occurrences = staging.write(_fingerprinted(_lines(documents).filter(F.size("words") > 0)), "line-occurrences")
    distinct = staging.write(occurrences.groupBy("line").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("first"),
        *[F.first(c).alias(c) for c in ("length", "bits", "one", "two")]), "lines")
    # Short lines have no near copies.  The last bits of a key tell its block.
    keys = F.array(*[F.xxhash64(_block("bits", k), ("one", "two")[k % 2]).bitwiseAND(-BLOCKS).bitwiseOR(k)
                     for k in range(BLOCKS)])
    keyed = distinct.filter(_edits(F.col("length") + 1, similarity) > 0).select(F.explode(keys).alias("key"), "line")
    # Most keys belong to one line; these end here.
    shared = staging.write(keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).filter("size > 1"),
                           "line-buckets")
    other_blocks = F.filter(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda k: k != F.col("key").bitwiseAND(BLOCKS - 1))
    parted = F.when(F.col("size") > LARGE_BUCKET, F.transform(
        other_blocks, lambda k: F.xxhash64("key", _block("bits", k)))).otherwise(F.array("key"))
    first = shared.join(distinct.select("line", "n", "length", "bits"), "line").select(
        F.explode(parted).alias("key"), F.struct("n", "line", "length", "bits").alias("own"))

    bucket = Window.partitionBy("key").orderBy(F.desc("own")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    centres = F.array(*[F.nth_value("own", k).over(bucket) for k in range(1, CENTRES + 1)])
    pairs = first.select("own", centres.alias("centres")).select("own", F.explode("centres").alias("centre"))
    pairs = pairs.filter((F.col("own.line") != F.col("centre.line")) & _near("own", "centre", similarity))
    pairs = staging.write(pairs.select(F.least("own.line", "centre.line").alias("a"), F.greatest(
        "own.line", "centre.line").alias("b")).distinct(), "line-pairs")
    links = _verified(documents, distinct, pairs, similarity, staging)
    groups = connected_components(links, staging)
    rest = _pairs_between_groups(shared, distinct, groups, similarity, staging)
    more = _verified(documents, distinct, rest.join(pairs, ["a", "b"], "left_anti"), similarity, staging)
    groups = connected_components(links.unionByName(more), staging)
    staging.drop(distinct, shared, pairs, links, rest, more)
    return occurrences, groups


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents without lines that repeat an earlier one, exactly or nearly.

    Of each group of alike lines the occurrence with the smallest ``doc_id``
    and place stays.  Lines without letters always stay.  ``text`` and, where
    there is one, ``n_chars`` are updated; other columns are unchanged.  A
    document of which nothing but lines without letters would remain is
    dropped whole.  Documents with no line to drop stay as they are, null and
    empty texts included.  Rows equal in ``doc_id`` and ``text`` count as one
    document and are treated alike.  An empty table gives an empty result.

    Some near copies are missed, mostly those close to the least similarity.
    Of lines with over a million words only exact copies are sure to be found.
    """
    staging = Staging(documents.sparkSession)
    occurrences, groups = line_groups(documents, staging, similarity)
    known = occurrences.join(groups, occurrences["line"] == groups["node"], "left").select(
        "doc_id", "row", "place", F.coalesce("component", "line").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "place")
    # Only lines that occur more than once can lose an occurrence.
    first = known.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = known.join(first, "group").filter("row != first.row or place != first.place")
    dropped = repeated.groupBy("row").agg(F.collect_set(F.col("place") + 1).alias("gone"))
    dropped = staging.write(dropped.select(F.struct("row", "gone").alias("found")), "dropped-lines")
    staging.drop(occurrences)

    whole = documents.select(F.struct("*").alias("document"))
    joined = whole.join(dropped, F.xxhash64("document.doc_id", "document.text") == F.col("found.row"), "left")
    lines = F.split("document.text", "\n")
    left = F.array_except(F.sequence(F.lit(1), F.size(lines)), "found.gone")
    text = F.when(F.col("found").isNull(), F.col("document.text")).otherwise(
        F.array_join(F.transform(F.array(lines), lambda x: F.transform(left, lambda k: F.element_at(x, k)))[0], "\n"))
    result = joined.withColumn("new_text", text).filter(F.col("found").isNull() | F.col("new_text").rlike(_LETTER))
    types = dict(documents.dtypes)
    changed = {"text": F.col("new_text"), "n_chars": F.when(
        F.col("found").isNull(), F.col("document.n_chars")).otherwise(F.length("new_text")).cast(types["n_chars"])
        if "n_chars" in types else None}
    return result.select(*[changed[c].alias(c) if c in changed else F.col("document")[c].alias(c)
                           for c in documents.columns])
