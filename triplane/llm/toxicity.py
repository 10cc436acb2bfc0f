"""Toxicity scores from a bidirectional recurrent network, trained in numpy.

Every word is described by an embedding of its own, if it is frequent, and by
embeddings of its character trigrams, so unseen forms of known insults are
recognised.  A gated recurrent network reads overlapping windows of words in
both directions, and attention pools each window into one score.  A text is
as toxic as its worst window; a logistic curve turns that into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplane.llm.common import flat_utf8, row_slices, share, words

WINDOW = 48
STRIDE = 36
UNITS = 8
EMBEDDING = 8
TRIGRAMS = 1 << 13
VOCABULARY = 4_000
# Bounds of training: labelled texts taken of each class (about), and passes over them.
TOXIC_TEXTS = 1_500
CLEAN_TEXTS = 3_000
EPOCHS = 16
THRESHOLD = 0.3


class _Words:
    """The distinct words of some texts, and each text's words as numbers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        start, length, hashes = words(data, offsets)
        self.hashes, first, self.number = np.unique(hashes, return_index=True, return_inverse=True)
        self.limits = np.searchsorted(start, offsets)
        start, length = start[first], length[first]
        # Trigrams around each byte of a word, with 0 beyond its ends.
        self.count = length
        self.begin = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(self.begin, length)
        at = np.repeat(start, length) + place
        before = np.where(place > 0, data[np.maximum(at - 1, 0)], 0).astype(np.int64)
        after = np.where(place < np.repeat(length, length) - 1, data[np.minimum(at + 1, len(data) - 1)], 0)
        self.trigrams = ((before * 961 + data[at]) * 773 + after) * 40_503 % 1_000_003 % TRIGRAMS

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of every window (-1 beyond the text) and each window's text."""
        size = np.diff(self.limits)
        count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(size)), count)
        k = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        at = (self.limits[:-1][text] + k * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < self.limits[1:][text][:, None]
        return np.where(inside, self.number[np.where(inside, at, 0)] if len(self.number) else -1, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], 1).astype(np.float32)


class Network:
    """Word and trigram embeddings, two recurrent layers, attention, output."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 11):
        draw = np.random.default_rng(seed)
        wide, gates = 2 * EMBEDDING, 3 * UNITS

        def some(*shape):
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.vocabulary = vocabulary  # sorted hashes; number 0 stands for other words
        self.p = {"word": some(len(vocabulary) + 1, EMBEDDING) * 0, "gram": some(TRIGRAMS, EMBEDDING) * 30,
                  "in0": some(wide, gates), "in1": some(wide, gates), "bias0": some(1, gates) * 0,
                  "bias1": some(1, gates) * 0, "loop0": some(UNITS, gates), "loop1": some(UNITS, gates),
                  "look": some(2 * UNITS, UNITS), "pick": some(UNITS, 1), "out": some(2 * UNITS, 1),
                  "shift": np.zeros((1, 1), np.float32)}
        self.slope, self.intercept = 1.0, 0.0

    def inputs(self, known: _Words, chosen: np.ndarray):
        """Embeddings of the chosen distinct words, and what made them."""
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, known.hashes[chosen]), len(self.vocabulary) - 1)
            number = np.where(self.vocabulary[at] == known.hashes[chosen], at + 1, 0)
        else:
            number = np.zeros(len(chosen), np.int64)
        count = known.count[chosen]
        first = np.cumsum(count) - count
        at = np.repeat(known.begin[chosen] - first, count) + np.arange(count.sum())
        grams = known.trigrams[at]
        mean = np.add.reduceat(self.p["gram"][grams], first) / count[:, None] if len(chosen) else np.zeros(
            (0, EMBEDDING))
        return np.hstack([self.p["word"][number], mean]).astype(np.float32), number, grams, count

    def _read(self, gates: np.ndarray, mask: np.ndarray, side: int, keep: list | None) -> np.ndarray:
        """States after each word; ``gates`` are the words' shares, (time, window, gate)."""
        loop, u = self.p[f"loop{side}"], UNITS
        state = np.zeros((gates.shape[1], u), np.float32)
        states = np.empty((*gates.shape[:2], u), np.float32)
        for t in (range(len(gates)) if side == 0 else range(len(gates) - 1, -1, -1)):
            back = state @ loop
            zr = _sigmoid(gates[t, :, :2 * u] + back[:, :2 * u])
            z, r = zr[:, :u], zr[:, u:]
            new = np.tanh(gates[t, :, 2 * u:] + r * back[:, 2 * u:])
            following = state + mask[t] * (1 - z) * (new - state)
            if keep is not None:
                keep.append((t, state, z, r, new, back[:, 2 * u:]))
            state = states[t] = following
        return states

    def forward(self, x: np.ndarray, number: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A score for each window; ``number`` is (window, time) into ``x``."""
        turned = number.T
        mask = (turned >= 0).astype(np.float32)[:, :, None]
        steps = ([], []) if keep is not None else (None, None)
        both = []
        for side in (0, 1):
            shares = x @ self.p[f"in{side}"] + self.p[f"bias{side}"]
            both.append(self._read(shares[turned], mask, side, steps[side]))
        states = np.concatenate(both, 2)
        looked = np.tanh(states @ self.p["look"])
        weight = np.exp(looked @ self.p["pick"]) * mask
        weight /= weight.sum(0) + 1e-9
        pooled = (weight * states).sum(0)
        if keep is not None:
            keep.update(turned=turned, mask=mask, steps=steps, states=states, looked=looked, weight=weight,
                        pooled=pooled)
        return (pooled @ self.p["out"] + self.p["shift"])[:, 0]

    def gradients(self, x: np.ndarray, k: dict, error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters and of ``x`` from the scores' errors."""
        p, u, g = self.p, UNITS, {}
        error = error[:, None].astype(np.float32)
        g["out"], g["shift"] = k["pooled"].T @ error, error.sum(0, keepdims=True)
        pooled = error @ p["out"].T
        states = k["weight"] * pooled
        along = (k["states"] * pooled).sum(2, keepdims=True)
        chosen = k["weight"] * (along - (k["weight"] * along).sum(0))
        g["pick"] = np.einsum("tbu,tbo->uo", k["looked"], chosen)
        looked = chosen * p["pick"][:, 0] * (1 - k["looked"] ** 2)
        g["look"] = np.einsum("tbs,tbu->su", k["states"], looked)
        states = states + looked @ p["look"].T
        flat, used = k["turned"].ravel(), k["turned"].ravel() >= 0
        to_x = np.zeros_like(x)
        for side in (0, 1):
            gates = np.zeros((*k["turned"].shape, 3 * u), np.float32)
            carried = np.zeros((gates.shape[1], u), np.float32)
            g[f"loop{side}"] = np.zeros_like(p[f"loop{side}"])
            for t, state, z, r, new, back in reversed(k["steps"][side]):
                total = (states[t, :, side * u:(side + 1) * u] + carried)
                moved = total * k["mask"][t]
                d_new = moved * (1 - z) * (1 - new**2)
                d_z = moved * (state - new) * z * (1 - z)
                d_r = d_new * back * r * (1 - r)
                gates[t] = np.hstack([d_z, d_r, d_new])
                looped = np.hstack([d_z, d_r, d_new * r])
                g[f"loop{side}"] += state.T @ looped
                carried = total - moved * (1 - z) + looped @ p[f"loop{side}"].T
            rows = gates.reshape(-1, 3 * u)[used]
            shares = _sums(flat[used], rows, len(x))
            g[f"in{side}"], g[f"bias{side}"] = x.T @ shares, shares.sum(0, keepdims=True)
            to_x += shares @ p[f"in{side}"].T
        return g, to_x

    def score_windows(self, known: _Words, number: np.ndarray, batch: int = 2_048) -> np.ndarray:
        x = self.inputs(known, np.arange(len(known.hashes)))[0]
        parts = [self.forward(x, number[k:k + batch]) for k in range(0, len(number), batch)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        data, offsets = flat_utf8(pc.utf8_lower(texts))
        worst = np.full(len(texts), -np.inf)
        for first, last in row_slices(offsets):
            known = _Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            number, text = known.windows()
            np.maximum.at(worst, text + first, self.score_windows(known, number))
        return np.where(np.isfinite(worst), _sigmoid(self.slope * np.where(np.isfinite(worst), worst, 0)
                                                     + self.intercept), 0.0)


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve from the worst windows' scores to probabilities, by
    Newton's method with a slight pull towards a flat curve."""
    x = np.column_stack([worst, np.ones(len(worst))])
    curve, pull = np.zeros(2), np.diag([0.05, 0.001])
    for _ in range(30):
        p = _sigmoid(x @ curve)
        steepness = x.T @ (x * (p * (1 - p))[:, None]) + pull
        curve = curve - np.linalg.solve(steepness, x.T @ (p - toxic) + pull @ curve)
    return float(curve[0]), float(curve[1])


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = EPOCHS, batch: int = 256, seed: int = 5) -> Network:
    """Train on labelled texts; every eighth only serves to set the curve."""
    draw = np.random.default_rng(seed)
    known = _Words(*flat_utf8(pc.utf8_lower(texts)))
    frequency = np.bincount(known.number, minlength=len(known.hashes))
    common = np.argsort(-frequency, kind="stable")[:VOCABULARY]
    net = Network(np.sort(known.hashes[common[frequency[common] > 4]]))
    number, text = known.windows()
    if not len(text):
        return net
    label, aside = toxic[text].astype(np.float32), text % 8 == 0
    first, second = ({name: np.zeros_like(v) for name, v in net.p.items()} for _ in range(2))
    step = 0
    suspicion = np.zeros(0)
    for epoch in range(epochs):
        # The windows of each text that look worst, and some at random.
        if epoch < 3:
            suspicion = draw.random(len(text))
        elif epoch % 2:
            suspicion = net.score_windows(known, number)
        order = np.lexsort([-suspicion, text])
        place = np.empty(len(text), int)
        place[order] = np.arange(len(text)) - np.searchsorted(text, text)[order]
        use = (place < np.where(label > 0, 3, 1)) | (draw.random(len(text)) < np.where(label > 0, 0, 0.1))
        use = draw.permutation(np.flatnonzero(use & ~aside))
        for low in range(0, len(use), batch):
            some = number[use[low:low + batch]]
            chosen, inverse = np.unique(some, return_inverse=True)
            inverse = inverse.reshape(some.shape) - int(chosen[0] < 0)
            x, word, grams, count = net.inputs(known, chosen[chosen >= 0])
            keep: dict = {}
            score = net.forward(x, inverse, keep)
            error = (_sigmoid(score) - label[use[low:low + batch]]) / len(some)
            g, to_x = net.gradients(x, keep, error)
            g["word"] = _sums(word, to_x[:, :EMBEDDING], len(net.p["word"]))
            g["gram"] = _sums(grams, np.repeat(to_x[:, EMBEDDING:] / count[:, None], count, axis=0), TRIGRAMS)
            step += 1
            for name, value in g.items():
                first[name] += 0.1 * (value - first[name])
                second[name] += 0.01 * (value**2 - second[name])
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net.p[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-7)).astype(np.float32)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, text, net.score_windows(known, number))
    judged = np.isfinite(worst) & (np.arange(len(texts)) % 8 == 0)
    if toxic[judged].any() and not toxic[judged].all():
        net.slope, net.intercept = _fit_curve(worst[judged], toxic[judged])
    return net


def train(documents: DataFrame, labels: DataFrame, learn: Column | None = None, toxic_texts: int = TOXIC_TEXTS,
          clean_texts: int = CLEAN_TEXTS) -> Network:
    """Learn from ``text`` and the ``toxic`` label of documents joined on
    ``doc_id``.  Classes with more texts than their bound give a sample chosen
    by a hash of the id.  Null texts and labels are passed over."""
    marked = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter("toxic in (0, 1)")
    if learn is not None:
        marked = marked.filter(learn)
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share_of = {k: min(1.0, bound / max(1, counts.get(k, 0))) for k, bound in ((1, toxic_texts), (0, clean_texts))}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    marked = marked.filter(part < F.when(F.col("toxic") == 1, share_of[1]).otherwise(share_of[0])).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter("text is not null")
    # The labels taken are few, by the bounds above, so the texts need not be shuffled.
    table = texts.join(F.broadcast(marked), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow()
    return fit(table.column("text").combine_chunks(), table.column("toxic").to_numpy())


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) of every row.

    All overlapping windows of the whole text are scored.  Texts that are null
    or have no words get score 0.  Repeated rows are each returned; other
    columns are not read.  An empty table gives an empty result.
    """
    shared = share(documents.sparkSession, network)

    def score(batches):
        network = shared()
        for batch in batches:
            value = network.score(batch.column("text")).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(value), pa.array((value >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")
