"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word enters as the sum of hashed vectors
for the word itself and for its first and last characters, so inflected and
unseen forms of a stem still count. Labels mark whole texts: training looks for
the most telling window of each text, learns from those, and looks again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.words import text_slices, words_of

WINDOW, STRIDE = 48, 24
BUCKETS = 1 << 14
INPUTS = 5
WIDTH, HIDDEN = 8, 8
CHUNK = 2048
SCORE_BYTES = 1 << 20
EXCERPT = 1024


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers (words x ``INPUTS``) of all words, and the index of each text's first word."""
    words = words_of(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    start, end = words.start, words.end
    spans = [(start, end), *((start, np.minimum(start + n, end)) for n in (4, 5, 6)), (np.maximum(end - 4, start), end)]
    buckets = [words.text_hash(*span) % np.uint64(BUCKETS) + np.uint64(i * BUCKETS) for i, span in enumerate(spans)]
    return np.stack(buckets, axis=1).astype(np.int32), words.first()


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and word count of overlapping windows that cover every word; a text without words has none."""
    counts = np.diff(first)
    each = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), each)
    place = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = first[text] + place * STRIDE
    return text, start, np.minimum(WINDOW, first[text + 1] - start)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name: ``inputs`` for words, ``x`` and ``h`` and ``b`` for the gates of both directions, then attention and output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, inputs: np.ndarray, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        size = {"x": (2, WIDTH, 3 * HIDDEN), "h": (2, HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
        weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in size.items()}
        return cls(weights | {"inputs": inputs, "b": np.zeros((2, 3 * HIDDEN), np.float32), "bias": np.zeros(1, np.float32)})

    def forward(self, buckets: np.ndarray, start: np.ndarray, count: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of the windows, and what training needs to go back."""
        w, steps, n = self.weights, int(count.max()), len(start)
        place = np.minimum(np.arange(steps)[:, None], count - 1) + start
        real = np.arange(steps)[:, None] < count
        word = w["inputs"][buckets[place]].sum(axis=2)
        states, tape = np.empty((steps, n, 2 * HIDDEN), np.float32), []
        for side, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            gates, h = word @ w["x"][side] + w["b"][side], np.zeros((n, HIDDEN), np.float32)
            for t in order:
                from_h = h @ w["h"][side]
                zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + from_h[:, : 2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                new = np.tanh(gates[t, :, 2 * HIDDEN :] + r * from_h[:, 2 * HIDDEN :])
                after = np.where(real[t][:, None], new + z * (h - new), h)
                if keep:
                    tape.append((side, t, h, z, r, new, from_h[:, 2 * HIDDEN :]))
                h = states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = after
        focus = np.where(real, states @ w["attend"], -np.inf)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        return pooled @ w["out"] + w["bias"], (place, real, word, states, tape, focus, pooled)

    def gradients(self, buckets: np.ndarray, start: np.ndarray, count: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss; those of ``inputs`` as rows (``at``, ``rows``)."""
        w = self.weights
        logit, (place, real, word, states, tape, focus, pooled) = self.forward(buckets, start, count, keep=True)
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        to_pooled = error[:, None] * w["out"]
        through = np.einsum("tnh,nh->tn", states, to_pooled)
        to_focus = focus * (through - (focus * through).sum(axis=0))
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * w["attend"]
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tnh,tn->h", states, to_focus)}
        out |= {name: np.zeros_like(w[name]) for name in ("x", "h", "b")}
        to_word, carry = np.zeros_like(word), [np.zeros((len(start), HIDDEN), np.float32) for _ in range(2)]
        for side, t, h, z, r, new, from_h in reversed(tape):
            down = carry[side] + to_states[t, :, side * HIDDEN : (side + 1) * HIDDEN]
            live = np.where(real[t][:, None], down, 0)
            to_new = live * (1 - z) * (1 - new * new)
            to_z, to_r = live * (h - new) * z * (1 - z), to_new * from_h * r * (1 - r)
            to_gate = np.concatenate([to_z, to_r, to_new], axis=1)
            to_h = np.concatenate([to_z, to_r, to_new * r], axis=1)
            out["x"][side] += word[t].T @ to_gate
            out["h"][side] += h.T @ to_h
            out["b"][side] += to_gate.sum(axis=0)
            to_word[t] += to_gate @ w["x"][side].T
            carry[side] = np.where(real[t][:, None], live * z, down) + to_h @ w["h"][side].T
        out["at"] = buckets[place[real]].ravel()
        out["rows"] = np.repeat(to_word[real], INPUTS, axis=0)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text: that of its most toxic window; 0 without words."""
        buckets, first = word_inputs(texts)
        text, start, count = windows(first)
        out = np.zeros(len(texts))
        for at in range(0, len(text), CHUNK):
            part = slice(at, at + CHUNK)
            logit, _ = self.forward(buckets, start[part], count[part])
            np.maximum.at(out, text[part], _sigmoid(logit.astype(np.float64)))
        return out


def _telling(text: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """The strongest window of each text."""
    order = np.lexsort((-strength, text))
    return order[np.append(True, text[order][1:] != text[order][:-1])]


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 2, epochs: int = 6, steps: int = 60, seed: int = 7) -> Network | None:
    """Fit a network to texts with labels 0 and 1; None unless both labels have words.

    Few texts are cut into smaller batches, so that an epoch has about ``steps`` of them.
    """
    rows = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [word_inputs(x.column("text")) for x in text_slices(iter([rows]), "text", SCORE_BYTES)]
    if not parts:
        return None
    buckets = np.concatenate([x for x, _ in parts])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(x) for _, x in parts])))
    text, start, count = windows(first)
    if len(np.unique(labels[text])) < 2:
        return None
    # A word's first coordinate starts as the shrunken log-odds of the texts that hold its bucket. One text of each kind
    # is not counted: otherwise the rare words of a toxic text would give it away and hide the telling ones.
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    of, positive = np.zeros(INPUTS * BUCKETS), np.zeros(INPUTS * BUCKETS)
    for column in buckets.T:
        held = np.unique(owner * (INPUTS * BUCKETS) + column)
        of += np.bincount(held % (INPUTS * BUCKETS), minlength=len(of))
        positive += np.bincount(held % (INPUTS * BUCKETS), labels[held // (INPUTS * BUCKETS)], len(of))
    del owner, held
    prior = labels.mean()
    negative, positive = np.maximum(0, of - positive - 1), np.maximum(0, positive - 1)
    share = (positive + 2 * prior) / (positive + negative + 2)
    often = of >= 3
    odds = np.log(share / (1 - share)) - np.log(prior / (1 - prior))
    draw = np.random.default_rng(seed)
    inputs = draw.normal(0, 0.05, (INPUTS * BUCKETS, WIDTH)).astype(np.float32)
    inputs[:, 0] = odds / 2
    network = Network.fresh(inputs, seed)
    odds = odds.astype(np.float32)
    word_odds = np.zeros(len(buckets) + 1, np.float32)
    word_odds[:-1] = odds[buckets[:, 0]]
    for column in buckets.T[1:]:
        np.maximum(word_odds[:-1], odds[column], out=word_odds[:-1])
    strength = np.maximum.reduceat(word_odds, np.stack([start, start + count], axis=1).ravel())[::2]
    first_moment = {k: np.zeros_like(v) for k, v in network.weights.items() if k != "inputs"}
    second_moment = {k: np.zeros_like(v) for k, v in first_moment.items()}
    seen = np.full(len(inputs), 1e-6, np.float32)
    step = 0
    chosen = np.zeros(0, np.int64)
    for _ in range(rounds):
        clean = np.flatnonzero(labels[text] == 0)
        telling = _telling(text, strength)
        toxic = telling[labels[text[telling]] == 1]
        chosen = np.concatenate([telling[labels[text[telling]] == 0], draw.choice(clean, min(len(clean), len(texts) // 2), replace=False),
                                 chosen[labels[text[chosen]] == 0]])
        chosen = np.append(chosen, np.repeat(toxic, max(1, len(chosen) // (2 * len(toxic)))))
        batch = min(128, max(8, len(chosen) // steps))
        for _ in range(epochs):
            draw.shuffle(chosen)
            for at in range(0, len(chosen), batch):
                part = chosen[at : at + batch]
                found = network.gradients(buckets, start[part], count[part], labels[text[part]])
                step += 1
                for name in first_moment:
                    first_moment[name] += 0.1 * (found[name] - first_moment[name])
                    second_moment[name] += 0.01 * (found[name] ** 2 - second_moment[name])
                    rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    network.weights[name] -= (rate * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)).astype(np.float32)
                common = often[found["at"]]
                where, rows = np.unique(found["at"][common], return_inverse=True)
                summed = np.stack([np.bincount(rows, c, len(where)) for c in found["rows"][common].T], axis=1)
                seen[where] += (summed**2).mean(axis=1)
                network.weights["inputs"][where] -= (0.02 * summed / np.sqrt(seen[where])[:, None]).astype(np.float32)
        strength = np.concatenate([network.forward(buckets, start[at : at + CHUNK], count[at : at + CHUNK])[0]
                                   for at in range(0, len(start), CHUNK)])
    return network


def excerpts(text: Column, longest: int) -> Column:
    """Texts of up to ``longest`` characters as they are; of longer ones, evenly spaced excerpts of about that length in all."""
    count = max(2, longest // EXCERPT)
    step = (F.length(text) - EXCERPT) / (count - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(EXCERPT)))
    return F.when(F.length(text) > max(longest, EXCERPT), F.array_join(parts, " ")).otherwise(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2500, longest: int = 128 * EXCERPT, key: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> Network | None:
    """Train on at most ``sample`` texts of each label, drawn by a hash of the key, and about ``longest`` characters of each.

    ``labels`` has ``key`` and ``label``; rows with a null in either are left
    out, and a key with both labels counts as toxic. The bounds keep training on
    one machine; scoring covers every row and whole texts.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(
        F.max(label).alias("__label"))
    drawn = [marked.where(F.col("__label") == x).orderBy(F.xxhash64("__key"), "__key").limit(sample) for x in (0, 1)]
    picked = docs.select(F.col(key).alias("__key"), excerpts(F.col(text), longest).alias("__text"))
    rows = picked.join(F.broadcast(drawn[0].union(drawn[1])), "__key").dropDuplicates(["__key"]).orderBy("__key").toArrow()
    if not rows.num_rows:
        return None
    return train(rows["__text"].combine_chunks(), rows["__label"].to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, network: Network | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, replacing one of that name.

    All overlapping windows of the whole text are scored, and the highest
    counts. Null and empty texts score 0, and so does every text if there was
    nothing to learn from.
    """
    if network is None:
        return docs.withColumn(score, F.lit(0.0))

    @F.arrow_udf("double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            rows = pa.RecordBatch.from_arrays([part], names=["text"])
            found = [network.scores(x.column("text")) for x in text_slices(iter([rows]), "text", SCORE_BYTES)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(score, scored(docs[text]))
