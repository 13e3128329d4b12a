"""Document quality from a linear-chain conditional random field over lines.

Each line has a hidden label, good or bad. Its features describe the line and its neighbours;
the chain learns how often labels change between lines. Forward-backward gives each line's
probability of being good, and a document's quality is their mean weighted by line length,
calibrated against the labels.

Training reads a bounded sample of labelled documents (``max_train_docs`` documents of at most
``max_train_chars`` characters), whose lines all carry the label of their document; scoring reads
every line of every document. A null or empty text has one empty line and gets a score like any
other. Without labels of both kinds every document scores 0.5 and is predicted good.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T

_SYMBOL, _UPPER, _BANG, _DIGIT, _OTHER = (np.zeros(256, bool) for _ in range(5))
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER[65:91] = True
_BANG[[ord(c) for c in "!?"]] = True
_DIGIT[48:58] = True
_OTHER[[ord(c) for c in "{}[]\\~^=+@_;:/"]] = True
_OWN = 7
N_FEATURES = 2 * _OWN + 1
BLOCK_LINES = 1000


class LineCrf(NamedTuple):
    """Weights of the features for 'good', log weights of label changes, and the calibration."""

    weights: np.ndarray
    changes: np.ndarray
    slope: float
    intercept: float


def line_features(part: T.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each line, its length in bytes, and its features with those of its neighbours."""
    found, split = T.words(part), T.lines(part)
    n = len(split.rows)
    line_of = np.searchsorted(split.begins, found.begins, "right") - 1
    n_words = np.bincount(line_of, minlength=n)
    size = split.ends - split.begins
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(size, 1)
    count = lambda table: T.sums_between(table[part.data], split.begins, split.ends)
    again = np.bincount(line_of, T.repeated_words(found), n)
    own = np.empty((n, _OWN))
    own[:, 0] = np.minimum(count(_SYMBOL) * per_word, 3)
    own[:, 1] = np.minimum(count(_BANG) * per_word, 3)
    own[:, 2] = count(_UPPER) * per_byte
    own[:, 3] = count(_DIGIT) * per_byte
    own[:, 4] = np.minimum(count(_OTHER) * per_word, 3)
    own[:, 5] = again * per_word
    own[:, 6] = np.bincount(line_of[1:], found.hashes[1:] == found.hashes[:-1], n) * per_word
    near = np.zeros_like(own)
    joined = split.rows[1:] == split.rows[:-1]
    near[1:][joined] += own[:-1][joined] / 2
    near[:-1][joined] += own[1:][joined] / 2
    return split.rows, size, np.hstack([own, near, np.ones((n, 1))])


def _messages(local: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Label probabilities of every line given itself and the lines before it in its chain.

    All chains advance together, one line a step. Long ones are cut into blocks that advance side by side
    too: what a block makes of any start is worked out first, then where each block really starts.
    """
    size = max(BLOCK_LINES, math.isqrt(int(lengths.max(initial=0))))
    n_blocks = -(-lengths // size)
    chain = np.repeat(np.arange(len(firsts)), n_blocks)
    number = np.arange(len(chain)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    begins, sizes = firsts[chain] + number * size, np.minimum(lengths[chain] - number * size, size)
    start = np.ones((len(chain), 2))
    inner = np.flatnonzero(number + 1 < n_blocks[chain])  # full blocks that another one follows
    if len(inner):
        through = np.tile(np.eye(2), (len(inner), 1, 1))
        for t in range(size):
            through = (through * local[begins[inner] + t][:, None, :]) @ move
            through /= through.sum((1, 2), keepdims=True)
        for k in range(number.max()):
            at = np.flatnonzero(number[inner] == k)
            value = (start[inner[at]][:, None, :] @ through[at])[:, 0]
            start[inner[at] + 1] = value / value.sum(1, keepdims=True)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes, start = begins[order], sizes[order], start[order]
    found = np.empty((len(local), 2))
    for t in range(int(sizes.max(initial=0))):
        at = begins[: np.searchsorted(-sizes, -t, "left")] + t
        value = local[at] * start[: len(at)]
        found[at] = value / value.sum(1, keepdims=True)
        start = found[at] @ move
    return found


def chain_marginals(scores: np.ndarray, rows: np.ndarray, changes: np.ndarray,
                    pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of 'good' per line by forward-backward, all documents of a slice at once.

    ``scores`` is each line's log odds for 'good' without its neighbours' labels; ``changes`` the
    2x2 log weights from one label to the next. With ``pairs`` also the sum over neighbouring
    lines of the joint label probabilities.
    """
    n = len(scores)
    firsts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if n else np.empty(0, int)
    lengths = np.diff(np.r_[firsts, n]) if n else firsts
    move = np.exp(changes)
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    local = np.stack([1 - good, good], 1)
    ahead = _messages(local, firsts, lengths, move)
    back = _messages(local[::-1], n - firsts - lengths, lengths, move.T)[::-1]
    both = ahead * back / local  # each has the line itself
    joint = None
    if pairs:
        inner = np.flatnonzero(rows[1:] == rows[:-1])
        each = ahead[inner][:, :, None] * move * back[inner + 1][:, None, :]
        joint = (each / each.sum((1, 2), keepdims=True)).sum(0)
    return both[:, 1] / both.sum(1), joint


def _weighted_mean(values: np.ndarray, rows: np.ndarray, size: np.ndarray, n: int) -> np.ndarray:
    weight = size + 1.0
    return np.bincount(rows, values * weight, n) / np.bincount(rows, weight, n)


def fit_crf(features: np.ndarray, rows: np.ndarray, size: np.ndarray, labels: np.ndarray,
            steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> LineCrf:
    """Maximise the likelihood of the line labels by Adam; ``labels`` has one entry per row."""
    if len(np.unique(labels)) < 2:
        return LineCrf(np.zeros(N_FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    target = labels[rows].astype(float)
    inner = rows[1:] == rows[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[:-1][inner].astype(int), target[1:][inner].astype(int)), 1)
    theta = np.zeros(N_FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, joint = chain_marginals(features @ theta[:N_FEATURES], rows,
                                      theta[N_FEATURES:].reshape(2, 2), pairs=True)
        slope = np.r_[features.T @ (target - good),
                      (seen - joint).ravel()] / len(rows) - decay * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights, changes = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
    good, _ = chain_marginals(features @ weights, rows, changes)
    raw = _weighted_mean(good, rows, size, len(labels))
    a, b = 8.0, -4.0  # logistic calibration of the mean by Newton's method with a weak prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30)))
        w = p * (1 - p)
        slope = np.array([((labels - p) * raw).sum() - 0.001 * (a - 8), (labels - p).sum() - 0.001 * (b + 4)])
        bend = np.array([[(w * raw * raw).sum() + 0.001, (w * raw).sum()], [(w * raw).sum(), w.sum() + 0.001]])
        a, b = np.clip(np.array([a, b]) + np.clip(np.linalg.solve(bend, slope), -4, 4), -100, 100)
    return LineCrf(weights, changes, float(a), float(b))


def score_slice(part: T.Slice, model: LineCrf) -> np.ndarray:
    """Quality of each text of a slice, 0 to 1."""
    rows, size, features = line_features(part)
    good, _ = chain_marginals(features @ model.weights, rows, model.changes)
    raw = _weighted_mean(good, rows, size, part.rows)
    return 1 / (1 + np.exp(-np.clip(model.slope * raw + model.intercept, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_train_docs: int = 6000,
          max_train_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> LineCrf:
    """Fit the field on a bounded sample of labelled documents.

    Executors turn texts into line features; only those of the sample reach the driver.
    """
    chosen = T.bounded_sample(labels, label_col, max_train_docs, id_col)
    rows = (docs.where(F.length(text_col) <= max_train_chars)
            .select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("label", "text"))

    def run(batches):
        for batch in batches:
            for part in T.slices(batch.column(1)):
                at, size, features = line_features(part)
                cuts = np.searchsorted(at, np.arange(part.rows + 1))
                blobs = [features[a:b].astype(np.float32).tobytes() for a, b in zip(cuts, cuts[1:])]
                sizes = [size[a:b].astype(np.int64).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(blobs, pa.binary()),
                     pa.array(sizes, pa.binary())], names=["label", "features", "sizes"])

    got = rows.mapInArrow(run, "label int, features binary, sizes binary").toArrow()
    table = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in got["features"].to_pylist()]
    if not table:
        return fit_crf(np.empty((0, N_FEATURES)), np.empty(0, int), np.empty(0), np.empty(0, int))
    size = np.concatenate([np.frombuffer(x, np.int64) for x in got["sizes"].to_pylist()])
    at = np.repeat(np.arange(len(table)), [len(x) for x in table])
    return fit_crf(np.concatenate(table).astype(float), at, size, np.array(got["label"].to_pylist()))


def score_documents(docs: DataFrame, model: LineCrf, **columns: str) -> DataFrame:
    """``doc_id, score, predicted`` for every document; ``columns`` may name id_col and text_col."""

    def run(part: T.Slice) -> dict[str, np.ndarray]:
        score = score_slice(part, model)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return T.map_texts(docs, run, "score double, predicted int", **columns)


def keep_good(docs: DataFrame, model: LineCrf, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose quality reaches ``threshold``, all columns unchanged."""
    return T.filter_texts(docs, lambda part: score_slice(part, model) >= threshold, text_col)
