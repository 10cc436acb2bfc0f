"""Finding personal data with strict patterns and a trained second look.

Strict patterns with validity checks give the base spans: mail addresses, IP
addresses, card numbers and telephone numbers.  Looser generators propose
further, overlapping candidates.  Boosted trees judge each candidate by its
format and the words before it, and those above a calibrated threshold are
added where no base span lies.

The trees learn from the text itself.  Positive examples are base spans
rewritten in the looser spellings, each in its own context.  Negative examples
are candidates that can't be personal data in any spelling, for example by
their check digit or number of digits.  What these checks look at is hidden from
the trees, so they judge spelling and context alone; a candidate that fails its
check is never added.  All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplane.llm.common import match_places, staged

KINDS = ("email", "ip", "card", "phone")

# The strict patterns.  Lookbehinds and possessive repeats only save time: they
# make a search linear on long runs of letters or digits.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser spellings: masked signs in addresses, groups of digits with any separators.
LOOSE = {
    "email": r"(?i)(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,63}+)+",
    "card": r"(?<![0-9])[0-9]{4}[ ./-]?[0-9]{4}[ ./-]?[0-9]{4}[ ./-]?[0-9]{1,4}(?![0-9])",
    "phone": r"(?<![\w.])(?:\+|00)?[(]?[0-9]{2,4}[)]?(?:[ ./-]{1,2}[(]?[0-9]{2,5}[)]?){2,4}(?![\w])",
}
# How strict spans are respelled as examples: replacements, one after the other.
RESPELLED = {
    "email": [[("@", at), (r"\.(?=[^@]*$)" if at == "@" else r"\.(?=[A-Za-z0-9-]+$)", dot)]
              for at in ("@", " @ ", "(at)", " (at) ", "[at]", " [at] ") for dot in (".", "(dot)", " (dot) ", " [dot] ")
              if (at, dot) != ("@", ".")],
    "card": [[("[^0-9]", ""), ("([0-9]{4})(?=[0-9])", f"$1{mark}")] for mark in ("", " ", "-", ".", "/")],
    "phone": [[(start, new), ("[ ().-]+", mark)] if mark else [(start, new)]
              for start, new in ((r"^\+", "00"), (r"^\+", ""), (r"^\+[0-9]{1,3}[ .-]*", ""),
                                 (r"^\+[0-9]{1,3}[ .-]+(?=[0-9])", "0"))
              for mark in ("", " ", "-", ".", "/")],
}
_DATE = (r"(?<![0-9])(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}"
         r"|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})(?![0-9])")
_CUES = {"email": r"(?i)e-?mail|contact|write|@", "card": r"(?i)card|visa|master|credit|pay",
         "phone": r"(?i)phone|tel|call|mobile|fax|contact"}
_CONTEXT = 24

# The share of added spans that must be right on held-back examples.
PRECISION = 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a strict match passes the check of its kind."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_like(part, F.lit(
            "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    return F.length(_digits(match)).between(9, 15) if kind == "phone" else F.lit(True)


def _possible(kind: Column, match: Column) -> Column:
    """Whether a candidate can be personal data of its kind in some spelling."""
    digits = _digits(match)
    card = F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    phone = F.length(digits).between(9, 15) & ~F.regexp_like(match, F.lit(_DATE))
    # A blank beside a plain full stop parts sentences; the last part of a host name has letters only.
    email = F.regexp_like(match, F.lit("[A-Za-z]{2}$")) & ~F.regexp_like(match, F.lit(r" \.|\. |[0-9_][A-Za-z]*$"))
    return F.when(kind == KINDS.index("card"), card).when(kind == KINDS.index("phone"), phone).otherwise(email)


def _respelled(span: Column) -> Column:
    """A base span in the looser spellings of its kind that the generators find."""
    found = F.array().cast("array<string>")
    for kind, spellings in RESPELLED.items():
        written = [reduce(lambda text, step: F.regexp_replace(text, *step), steps, span["match"])
                   for steps in spellings]
        loose = F.filter(F.array_distinct(F.array(*written)), lambda w: F.regexp_substr(w, F.lit(LOOSE[kind])) == w)
        found = F.when(span["kind"] == KINDS.index(kind), loose).otherwise(found)
    return found


def _spans(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    """All matches of some kinds, each with the number of its kind."""
    kinds = []
    for kind, pattern in patterns.items():
        places = match_places(text, pattern)
        if strict:
            places = F.filter(places, lambda s: _valid(kind, s["match"]))
        kinds.append(F.transform(places, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"),
            s["match"].alias("match"))))
    return F.array_sort(F.concat(*kinds))


def _before(candidate: Column, text: Column) -> Column:
    start = candidate["start"]
    return F.substring(text, F.greatest(start - _CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(_CONTEXT)))


def _features(kind: Column, match: Column, before: Column) -> Column:
    """Spelling and context of a candidate as numbers."""
    cue = reduce(lambda rest, k: F.when(kind == KINDS.index(k), F.regexp_like(before, F.lit(_CUES[k]))).otherwise(rest),
                 _CUES, F.lit(False))
    numbers = [kind, F.length(F.regexp_replace(match, "[^ ]", "")), F.length(F.regexp_replace(match, "[^.]", "")),
               F.length(F.regexp_replace(match, "[^()-]", "")),
               F.length(F.regexp_substr(match, F.lit("^[^0-9]*[0-9]+"))),
               F.length(F.regexp_substr(match, F.lit("[0-9]+$"))), F.regexp_like(match, F.lit(r"^[(+]?0")),
               cue, F.regexp_like(before, F.lit("[0-9][^A-Za-z]*$"))]
    return F.array(*[F.coalesce(n.cast("double"), F.lit(0.0)) for n in numbers])


def _overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its ``base`` spans and further ``loose`` candidates."""
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("base", _spans(F.col("text"), STRICT, strict=True))
    return rows.withColumn("loose", _spans(F.col("text"), LOOSE, strict=False))


def _as_expression(node, features: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(features[split.featureIndex()] <= split.threshold(), _as_expression(node.leftChild(), features)
                  ).otherwise(_as_expression(node.rightChild(), features))


class Judge:
    """Boosted trees as an expression, and the threshold of each kind."""

    def __init__(self, model=None, thresholds: dict[int, float] | None = None):
        self.trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)] if model else []
        self.thresholds = thresholds or {}

    def score(self, features: Column) -> Column:
        return sum((_as_expression(root, features) * weight for weight, root in self.trees), F.lit(0.0))

    def accepts(self, kind: Column, score: Column) -> Column:
        least = reduce(lambda rest, k: F.when(kind == k, F.lit(self.thresholds[k])).otherwise(rest),
                       self.thresholds, F.lit(float("inf")))
        return score >= least


def train(documents: DataFrame, precision: float = PRECISION) -> Judge:
    """Fit the trees on all examples that the documents give.

    A quarter of them is held back; each kind's threshold is the lowest score
    from which on at least ``precision`` of these are positive.  Without both
    positive and negative examples nothing is ever added to the base spans.
    """
    wrong = F.filter("loose", lambda c: ~_possible(c["kind"], c["match"])
                     & ~F.exists("base", lambda b: _overlaps(b, c)))
    spans = F.concat(F.transform("base", lambda b: F.struct(b.alias("span"), F.lit(1.0).alias("label"))),
                     F.transform(wrong, lambda c: F.struct(c.alias("span"), F.lit(0.0).alias("label"))))
    found = _candidates(documents).select("text", F.explode(spans).alias("e")).select(
        "e.label", "e.span", _before(F.col("e.span"), F.col("text")).alias("before"),
        F.xxhash64("text", "e").alias("key"))
    # All spellings of a span share its key, so none is held back while others are learned.
    match = F.when(F.col("label") == 1, _respelled(F.col("span"))).otherwise(F.array("span.match"))
    found = found.select("label", "before", "key", F.col("span.kind").alias("kind"), F.explode(match).alias("match"))
    features = _features(F.col("kind"), F.col("match"), F.col("before"))
    found = found.select("label", "key", "kind", features.alias("features"))
    found = staged(found, "personal-data-examples")
    aside = F.pmod(F.col("key"), F.lit(4)) == 0
    learned = found.filter(~aside).select(array_to_vector("features").alias("features"), "label")
    if learned.select("label").distinct().count() < 2:
        return Judge()
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(learned)
    judge = Judge(model)
    held = found.filter(aside).select("kind", "label", judge.score(F.col("features")).alias("score"))
    scores = held.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    down = Window.partitionBy("kind").orderBy(F.desc("score"))
    right = scores.select("kind", "score", F.sum("right").over(down).alias("right"), F.sum("n").over(down).alias("n"))
    lowest = right.filter(F.col("right") >= precision * F.col("n")).groupBy("kind").agg(F.min("score").alias("score"))
    judge.thresholds = {r["kind"]: r["score"] for r in lowest.collect()}
    return judge


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(documents: DataFrame, judge: Judge) -> DataFrame:
    """Personal data of every row: the number of base spans of each kind, the
    SHA-256 digest of the base spans and all ``spans``, written as
    ``kind:start:end`` in code points with the end exclusive.

    A null text counts as empty and has no spans.  Texts of any length are
    searched whole.  Repeated rows are each returned; other columns are not
    read.  An empty table gives an empty result.
    """
    rows = _candidates(documents)
    if judge.trees:
        # Most candidates end here, before they are scored.
        possible = F.filter("loose", lambda c: ~F.exists("base", lambda b: _overlaps(b, c))
                            & _possible(c["kind"], c["match"]))
        scored = F.transform(possible, lambda c: F.struct(
            judge.score(_features(c["kind"], c["match"], _before(c, F.col("text")))).alias("score"),
            c["start"].alias("start"),
            c["kind"].alias("kind"), c["end"].alias("end")))
        free = F.filter(scored, lambda c: judge.accepts(c["kind"], c["score"]))
        rows = rows.withColumn("free", free)
        # From the highest score down, each addition stays that overlaps none before it.
        best = F.aggregate(F.reverse(F.array_sort("free")), F.filter("free", lambda c: F.lit(False)), lambda kept, c: F.when(
            F.exists(kept, lambda k: _overlaps(k, c)), kept).otherwise(F.concat(kept, F.array(c))))
    else:
        best = F.expr("cast(array() as array<struct<score: double, start: int, kind: int, end: int>>)")

    def plain(spans: Column | str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                     s["end"].alias("end")))

    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                       _written(F.array_sort(F.concat(plain("base"), plain(best)))).alias("spans"))
