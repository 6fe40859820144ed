"""Language identification with a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a window of bytes, one in each direction, and
their states label every position with language probabilities.  A document's
probabilities are the mean over all its positions, so whole texts count.

The network is trained here with numpy, by backpropagation through time, on a
bounded sample: ``SAMPLE_DOCUMENTS`` labelled documents of each language, each
with one window from a random place.  Its few thousand weights are shipped
with the tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mindlake.llm import words
from mindlake.sources.tables import read_table

#: Labelled documents of each language that the network learns from, at most.
SAMPLE_DOCUMENTS = 600
WINDOW = 96
STATES = 8
#: Windows that are read side by side.
BATCH = 1024
UNKNOWN = "und"


def _byte_classes() -> np.ndarray:
    """Bytes as the network sees them: no case, and one class each for digits and white space."""
    classes = np.arange(256, dtype=np.uint8)
    classes[ord("A"):ord("Z") + 1] += 32
    classes[ord("0"):ord("9") + 1] = ord("0")
    classes[:33] = 32
    return classes


_CLASSES = _byte_classes()


class Network(NamedTuple):
    """Weights: for each direction, of bytes and of states (gate first, then candidate); then of labels."""

    by_byte: np.ndarray    # 2 x 256 x 2*STATES
    by_state: np.ndarray   # 2 x STATES x 2*STATES
    label: np.ndarray      # 2*STATES x languages
    bias: np.ndarray       # languages

    def read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after, and activations at, each step over ``codes`` (time x windows), for both directions.

        With gate z = (1 + tanh a) / 2 and candidate c = tanh b, the state moves by z * (c - state).
        """
        steps, n = codes.shape
        states = np.zeros((2, steps + 1, n, STATES), np.float32)
        active = np.empty((2, steps, n, 2 * STATES), np.float32)
        for way, order in enumerate((codes, codes[::-1])):
            state = states[way, 0]
            for t in range(steps):
                a = np.take(self.by_byte[way], order[t], axis=0, out=active[way, t], mode="clip")
                a += state @ self.by_state[way]
                np.tanh(a, out=a)
                after = states[way, t + 1]
                np.subtract(a[:, STATES:], state, out=after)
                after *= a[:, :STATES] * np.float32(0.5) + np.float32(0.5)
                after += state
                state = after
        return states, active

    def pool(self, codes: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Sums of the language probabilities over each window's valid positions: windows x languages.

        The same steps as ``read`` and ``label_positions``, keeping only the current state.
        """
        steps, n = codes.shape
        scores = np.empty((steps, n, len(self.bias)), np.float32)
        scores[:] = self.bias
        a, gate, change = (np.empty((n, k * STATES), np.float32) for k in (2, 1, 1))
        for way in range(2):
            state = np.zeros((n, STATES), np.float32)
            label = self.label[way * STATES:(way + 1) * STATES]
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                np.take(self.by_byte[way], codes[t], axis=0, out=a, mode="clip")
                a += state @ self.by_state[way]
                np.tanh(a, out=a)
                np.subtract(a[:, STATES:], state, out=change)
                np.add(a[:, :STATES], 1, out=gate)
                change *= gate
                change *= np.float32(0.5)
                state += change
                scores[t] += state @ label
        np.exp(scores, out=scores)
        weight = scores[..., 0].copy()
        for k in range(1, scores.shape[2]):
            weight += scores[..., k]
        np.divide(valid, weight, out=weight)
        return np.stack([np.einsum("tn,tn->n", scores[..., k], weight) for k in range(scores.shape[2])], 1)

    def label_positions(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of the languages: time x windows x languages."""
        scores = states[0, 1:] @ self.label[:STATES] + states[1, :0:-1] @ self.label[STATES:] + self.bias
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores


def gradients(net: Network, codes: np.ndarray, truth: np.ndarray, valid: np.ndarray) -> tuple[float, Network]:
    """Mean loss over valid positions and its gradient, by backpropagation through time."""
    steps, n = codes.shape
    states, active = net.read(codes)
    error = net.label_positions(states)
    picked = np.take_along_axis(error, np.broadcast_to(truth[None, :, None], (steps, n, 1)), 2)[..., 0]
    total = max(1, valid.sum())
    loss = float(-(np.log(picked + 1e-9) * valid).sum() / total)
    error -= np.eye(len(net.bias), dtype=np.float32)[truth]
    error *= (valid / total)[..., None]
    both = np.concatenate([states[0, 1:], states[1, :0:-1]], -1)
    d_label = np.tensordot(both, error, ([0, 1], [0, 1]))
    d_both = error @ net.label.T
    d_byte, d_state = np.zeros_like(net.by_byte), np.zeros_like(net.by_state)
    for way, order in enumerate((codes, codes[::-1])):
        into = d_both[:, :, :STATES] if way == 0 else d_both[::-1, :, STATES:]
        carry = np.zeros((n, STATES), np.float32)
        d_active = np.empty_like(active[way])
        for t in range(steps - 1, -1, -1):
            carry = carry + into[t]
            a, before = active[way, t], states[way, t]
            gate = a[:, :STATES] * 0.5 + 0.5
            d_active[t, :, :STATES] = carry * (a[:, STATES:] - before) * 0.5
            d_active[t, :, STATES:] = carry * gate
            d_active[t] *= 1 - a * a
            carry = carry * (1 - gate) + d_active[t] @ net.by_state[way].T
        d_state[way] = np.tensordot(states[way, :-1], d_active, ([0, 1], [0, 1]))
        flat = d_active.reshape(-1, 2 * STATES)
        for k in range(2 * STATES):
            d_byte[way, :, k] = np.bincount(order.ravel(), flat[:, k], 256)
    return loss, Network(d_byte, d_state, d_label, error.sum((0, 1)))


def train(texts: list[bytes], labels: np.ndarray, languages: int, rounds: int = 300, seed: int = 7) -> Network:
    """Fit a network to windows of text with Adam; ``labels`` are numbers below ``languages``."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    net = Network(draw(2, 256, 2 * STATES), draw(2, STATES, 2 * STATES), draw(2 * STATES, languages),
                  np.zeros(languages, np.float32))
    codes, valid = lay_out([np.frombuffer(text, np.uint8) for text in texts])
    first, second = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    # Each language is drawn as often as any other.
    share = 1 / np.bincount(labels, minlength=languages)[labels]
    for step in range(1, rounds + 1):
        pick = random.choice(len(texts), min(len(texts), 128), p=share / share.sum())
        _, slope = gradients(net, codes[:, pick], labels[pick], valid[:, pick])
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m, v in zip(net, slope, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def lay_out(windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as columns of byte classes, padded with white space, and which positions are text."""
    codes, valid = np.full((len(windows), WINDOW), 32, np.uint8), np.zeros((len(windows), WINDOW), np.float32)
    for k, window in enumerate(window[:WINDOW] for window in windows):
        codes[k, :len(window)], valid[k, :len(window)] = _CLASSES[window], 1
    return np.ascontiguousarray(codes.T), np.ascontiguousarray(valid.T)


def document_probabilities(net: Network, part: words.Slice) -> np.ndarray:
    """Mean probabilities over all positions of each text of a slice; zero for empty texts."""
    sizes = np.diff(part.offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = part.offsets[:-1][owner] + within * WINDOW
    lengths = np.minimum(WINDOW, part.offsets[1:][owner] - start)
    data = np.concatenate([_CLASSES[part.data], np.full(WINDOW, 32, np.uint8)])
    total = np.zeros((len(sizes), len(net.bias)))
    steps = np.arange(WINDOW)[:, None]
    for k in range(0, len(owner), BATCH):
        a, n = start[k:k + BATCH], lengths[k:k + BATCH]
        valid = steps < n
        codes = np.where(valid, data[a + steps], np.uint8(32))
        pooled = net.pool(codes, valid)
        for j in range(pooled.shape[1]):
            total[:, j] += np.bincount(owner[k:k + BATCH], pooled[:, j], len(sizes))
    return total / np.maximum(sizes, 1)[:, None]


class Identifier(NamedTuple):
    """A trained network and the languages that it tells apart."""

    net: Network
    languages: list[str]

    def __call__(self, text: Column) -> Column:
        """Language and score of each text, as a struct; ``und`` with score 0 for null or without a letter."""
        net, languages = self

        @F.arrow_udf("lang string, score double")
        def identify(column: pa.Array) -> pa.Array:
            found = [document_probabilities(net, part) for part in words.slices(column)]
            shares = np.concatenate(found) if found else np.zeros((0, len(languages)))
            names = np.array(languages, object)[shares.argmax(1)]
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.clip(shares.max(1), 0, 1))], ["lang", "score"])

        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not languages:
            return nothing
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(nothing)


def fit(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Identifier:
    """Learn from ``labelled`` (doc_id, text, lang): ``sample`` documents of each language, by hash.

    Rows without a language or a letter teach nothing.  Without any, every text is ``und``.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    seed = F.xxhash64("doc_id", F.length("text"))
    at = 1 + F.pmod(seed, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    windows = usable.select("lang", seed.alias("seed"), F.substring(F.col("text"), at, F.lit(WINDOW)).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("seed", "text"))
    rows = windows.withColumn("place", place).where(F.col("place") <= sample).orderBy("lang", "place").collect()
    languages = sorted({row.lang for row in rows})
    if not languages:
        return Identifier(None, [])
    labels = np.array([languages.index(row.lang) for row in rows])
    return Identifier(train([row.text.encode() for row in rows], labels, len(languages)), languages)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that the network never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that learned from the documents not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    identify = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
