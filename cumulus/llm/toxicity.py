"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

A text is read as overlapping windows of words.  Every word enters as two embeddings, one of the
word itself and one of its characters (runs of three and five), so that new forms of a known
insult still count.  Gated recurrent units read each window in both directions, attention weighs the
word positions, and a logistic output scores the window.  A text is as toxic as its worst window.

The network is written in numpy: it is trained on a bounded sample of labelled texts, and scores
Arrow batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.words import SPACE, layout, slices

WINDOW, STEP = 48, 43
UNITS, SIZE, TABLE = 8, 16, 1 << 14
_HELD = np.float32(30)  # an update gate this far open keeps the state: padding changes nothing

_GAP = SPACE.copy()
_GAP[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Text:
    """Texts as windows over their distinct words.

    `windows` has a column for each window and a row for each word position, holding numbers of distinct words;
    `text` tells the text of each window.  `parts` are the character runs of the distinct words, starting at `begins`.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = layout(texts)
        gap = _GAP[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        word = ~gap
        starts = np.flatnonzero(word & (np.append(True, gap[:-1]) | edge[:-1])) if len(data) else np.zeros(0, np.int64)
        ends = np.flatnonzero(word & (np.append(gap[1:], True) | edge[1:])) + 1 if len(data) else starts
        # All bytes from one word's start to the next one's, with gaps blanked, so that equal words are equal values.
        sizes = ends - starts
        closed = np.cumsum(sizes)
        kept = _LOWER[data[word]]
        values = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(0, closed).astype(np.int32)), pa.py_buffer(kept)]).dictionary_encode()
        self._windows(np.asarray(values.indices), np.searchsorted(starts, offsets), len(values.dictionary))
        self._characters(values.dictionary)

    def _windows(self, words: np.ndarray, first: np.ndarray, pad: int) -> None:
        counts = np.diff(first)
        each = np.where(counts > 0, -(-np.maximum(counts - WINDOW, 0) // STEP) + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), each)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(each) - each, each)
        at = first[self.text] + nth * STEP + np.arange(WINDOW)[:, None]
        inside = at < first[self.text + 1]
        self.windows = np.where(inside, np.append(words, pad)[np.where(inside, at, -1)], pad).astype(np.int32)

    def _characters(self, words: pa.Array) -> None:
        data, offsets = layout(words)
        n = len(words)
        spaced = np.full(len(data) + n + 5, 32, np.uint64)
        spaced[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(offsets))] = data
        self.begins = offsets[:-1] + np.arange(n)
        self.lengths = np.diff(offsets) + 1
        place = np.arange(len(data) + n)
        end = np.repeat(self.begins + self.lengths, self.lengths)
        three = spaced[place] | spaced[place + 1] << np.uint64(8) | spaced[place + 2] << np.uint64(16)
        five = three | spaced[place + 3] << np.uint64(24) | spaced[place + 4] << np.uint64(32) | np.uint64(1 << 40)
        self.parts = np.stack([np.where(place + k - 1 <= end, _bucket(x), 0) for k, x in ((3, three), (5, five))])
        whole = np.cumsum(five * (place - np.repeat(self.begins, self.lengths) + 1).astype(np.uint64) ** np.uint64(3), dtype=np.uint64)
        last = self.begins + self.lengths - 1
        self.words = _bucket(np.diff(whole[last], prepend=np.uint64(0))) if n else np.zeros(0, np.int64)


def _bucket(x: np.ndarray) -> np.ndarray:
    """Row 1 to TABLE - 1 of an embedding table; row 0 stays zero."""
    return ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % (TABLE - 1) + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def new_model(seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    h = UNITS
    shapes = {"word": (TABLE, SIZE), "char": (TABLE, SIZE), "enter": (2 * SIZE, 6 * h), "enter0": (6 * h,),
              "recur": (2, h, 3 * h), "attend": (2 * h, h), "attend0": (h,), "weigh": (h,), "out": (2 * h,), "out0": (1,)}
    model = {k: (random.standard_normal(s) * (0.1 if k in ("word", "char") else 1 / np.sqrt(s[-2] if len(s) > 1 else s[0]))
                 ).astype(np.float32) for k, s in shapes.items()}
    model["word"][0] = model["char"][0] = model["enter0"][:] = model["attend0"][:] = 0
    model["out0"][:] = -3
    return model


def _inputs(model: dict, text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings of the distinct words, and what the gates get from each; the last row is for padding."""
    x = np.zeros((len(text.words), 2 * SIZE), np.float32)
    if len(x):
        x[:, :SIZE] = model["word"][text.words]
        for s in range(0, len(x), 1 << 14):
            e = min(s + (1 << 14), len(x))
            a, b = text.begins[s], text.begins[e - 1] + text.lengths[e - 1]
            parts = model["char"][text.parts[0, a:b]] + model["char"][text.parts[1, a:b]]
            x[s:e, SIZE:] = np.add.reduceat(parts, text.begins[s:e] - a) / np.sqrt(text.lengths[s:e, None], dtype=np.float32)
    gates = np.zeros((len(x) + 1, 6 * UNITS), np.float32)
    gates[:-1] = x @ model["enter"] + model["enter0"]
    gates[-1, :UNITS] = gates[-1, 3 * UNITS:4 * UNITS] = _HELD
    return x, gates


def _read(model: dict, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, tuple]:
    """Logit of every window.  `trace` collects what the gradient needs."""
    h, (steps, n) = UNITS, windows.shape
    state = np.zeros((2, n, h), np.float32)
    states = np.empty((steps, n, 2 * h), np.float32)
    ahead, back = np.ascontiguousarray(gates[:, :3 * h]), np.ascontiguousarray(gates[:, 3 * h:])
    given = np.empty((2, n, 3 * h), np.float32)
    for t in range(steps):
        np.take(ahead, windows[t], axis=0, out=given[0], mode="clip")
        np.take(back, windows[steps - 1 - t], axis=0, out=given[1], mode="clip")
        inner = state @ model["recur"]
        both = _sigmoid(given[..., :2 * h] + inner[..., :2 * h])
        keep, reset = both[..., :h], both[..., h:]
        new = reset * inner[..., 2 * h:]
        new += given[..., 2 * h:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, keep, reset, new, inner[..., 2 * h:]))
        state = new + keep * (state - new)
        states[t, :, :h], states[steps - 1 - t, :, h:] = state
    seen = np.tanh(states @ model["attend"] + model["attend0"])
    weight = np.where(windows == len(gates) - 1, np.float32(-1e9), seen @ model["weigh"])
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ model["out"] + model["out0"][0], (states, seen, weight, pooled)


def _gradient(model: dict, text: Text, slope) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradient of a loss whose slope in the window logits is `slope(logits)`; also the logits."""
    h, (steps, n) = UNITS, text.windows.shape
    x, gates = _inputs(model, text)
    trace: list = []
    logits, (states, seen, weight, pooled) = _read(model, gates, text.windows, trace)
    d = slope(logits).astype(np.float32)
    grad = {"out": pooled.T @ d, "out0": d.sum(keepdims=True)}
    to_pooled = d[:, None] * model["out"]
    to_states = weight[..., None] * to_pooled
    to_weight = np.einsum("tnh,nh->tn", states, to_pooled)
    to_weight = weight * (to_weight - (weight * to_weight).sum(0))
    grad["weigh"] = np.einsum("tn,tnk->k", to_weight, seen)
    to_seen = to_weight[..., None] * model["weigh"] * (1 - seen * seen)
    grad["attend"], grad["attend0"] = np.einsum("tnh,tnk->hk", states, to_seen, optimize=True), to_seen.sum((0, 1))
    to_states = to_states + to_seen @ model["attend"].T
    grad["recur"] = np.zeros_like(model["recur"])
    to_gates = np.zeros_like(gates)
    back = np.zeros((2, n, h), np.float32)
    given = np.empty((2, steps, n, 3 * h), np.float32)
    for t in reversed(range(steps)):
        state, keep, reset, new, inner = trace[t]
        back = back + np.stack((to_states[t, :, :h], to_states[steps - 1 - t, :, h:]))
        to_new = back * (1 - keep) * (1 - new * new)
        to_keep = back * (state - new) * keep * (1 - keep)
        to_reset = to_new * inner * reset * (1 - reset)
        through = np.concatenate((to_keep, to_reset, to_new * reset), axis=2)
        grad["recur"] += state.transpose(0, 2, 1) @ through
        back = back * keep + through @ model["recur"].transpose(0, 2, 1)
        now = np.concatenate((to_keep, to_reset, to_new), axis=2)
        given[0, t], given[1, steps - 1 - t] = now
    places = text.windows.ravel()
    order = np.argsort(places, kind="stable")
    found, begins = np.unique(places[order], return_index=True)
    for k in range(2):
        to_gates[found, 3 * h * k:3 * h * (k + 1)] = np.add.reduceat(given[k].reshape(-1, 3 * h)[order], begins)
    to_gates = to_gates[:-1]
    grad["enter"], grad["enter0"] = x.T @ to_gates, to_gates.sum(0)
    to_x = to_gates @ model["enter"].T
    grad["word"], grad["char"] = np.zeros_like(model["word"]), np.zeros_like(model["char"])
    _add(grad["word"], text.words, to_x[:, :SIZE])
    share = to_x[:, SIZE:] / np.sqrt(text.lengths[:, None], dtype=np.float32)
    word = np.repeat(np.arange(len(share)), text.lengths)
    for parts in text.parts:
        _add(grad["char"], parts, share, word)
    grad["word"][0] = grad["char"][0] = 0
    return grad, logits


def _add(table: np.ndarray, rows: np.ndarray, values: np.ndarray, which: np.ndarray | None = None) -> None:
    """Add values (or values[which]) to the given rows of a table; rows may repeat."""
    for k in range(table.shape[1]):
        column = np.ascontiguousarray(values[:, k])
        table[:, k] += np.bincount(rows, column if which is None else column[which], len(table))


def train(texts: list[str], labels: np.ndarray, passes: int = 3, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network: a text is toxic if any of its windows is, each window independently."""
    model, random = new_model(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    passes = max(passes, -(-120 * batch // max(1, len(texts))))  # small samples need as many steps
    step = 0
    for _ in range(passes if len(texts) else 0):
        order = random.permutation(len(texts))
        for s in range(0, len(order), batch):
            chosen = order[s:s + batch]
            text = Text(pa.array([texts[i] for i in chosen], pa.string()))
            if not len(text.text):
                continue
            toxic = labels[chosen].astype(bool)

            def slope(logits: np.ndarray) -> np.ndarray:
                # -log of the chance that no window is toxic, summed by text
                clean = np.bincount(text.text, np.logaddexp(0, logits), len(chosen))
                pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-4), 1.0)
                return pull[text.text] / (1 + np.exp(-logits)) / len(chosen)

            grad, _ = _gradient(model, text, slope)
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def text_scores(model: dict, texts: pa.Array, windows: int = 2048) -> np.ndarray:
    """The largest window score of each text; 0 for texts without words."""
    text = Text(texts)
    scores = np.zeros(len(texts))
    if len(text.text):
        gates = _inputs(model, text)[1]
        n = text.windows.shape[1]
        logits = np.concatenate([_read(model, gates, text.windows[:, s:s + windows])[0] for s in range(0, n, windows)])
        np.maximum.at(scores, text.text, 1 / (1 + np.exp(-logits.astype(np.float64))))
    return scores


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        usable: Column | None = None, max_texts: int = 3000) -> dict[str, np.ndarray]:
    """Train on labelled documents, `max_texts` at most (half of them toxic if there are so many).

    `usable` is a condition on the labels' `id_col` that says which ones may be learnt from.  Labels other than
    0 and 1 are ignored; where an id has several, the larger counts.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
    chance = F.xxhash64("_id", F.lit("sample"))
    chosen = (known.where("_label = 1").orderBy(chance).limit(max_texts // 2)
              .unionByName(known.where("_label = 0").orderBy(chance).limit(max_texts // 2)))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .join(F.broadcast(chosen), "_id").where("_text is not null").toPandas().sort_values(["_id", "_text"]))
    return train(rows["_text"].tolist(), rows["_label"].to_numpy())


def score(docs: DataFrame, model: dict, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add `name`, the toxicity of every whole text, from 0 to 1.

    Null and empty texts, and texts without a word, score 0.  The label, id, language and source play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 21)
            yield pa.array(np.concatenate([np.zeros(0), *(text_scores(shared.value, part.column(0)) for part in parts)]))

    return docs.withColumn(name, scores(F.col(text_col).cast("string")))
