"""Toxicity from a weighted finite-state grammar over clauses.

Words are read as a few symbols: insult, threat, target (you, he, they ...), negation, reported
speech and other. Four small transducers rewrite them in turn: reported speech turns the offences
that follow into quoted ones, negation turns those within reach into denied ones, a target nearby
turns them into aimed ones, and the last one keeps offences alone. Their composition is one automaton that
reads a clause once. A text's matches, by kind, are weighted by a logistic model into a score.

Weights, and offensive words beyond the given ones, are learned from a bounded sample of labelled
documents (``max_train_docs``). Only clauses with an offensive word are read word by word. A text
without a match, empty and null ones included, gets the score of zero matches.
Without labels of both kinds, every match counts as toxic.
"""

from __future__ import annotations

import re
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T
from padron.llm.bpe import texts_of

INSULTS = frozenset("idiot idiots moron morons scum trash loser losers clown clowns stupid pathetic worthless "
                    "disgusting dumb imbecile bastard vermin filth".split())
THREATS = frozenset("kill murder hurt destroy strangle shoot stab".split())
TARGETS = frozenset("you your yourself he she they him her them he's you're they're".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't neither without".split())
REPORTS = frozenset("said says say claimed claims called calls wrote quoted reported reportedly".split())

#: Input symbols, and what offences become: q quoted, d denied, a aimed; capitals are threats.
SYMBOLS = "itgnr-"
KINDS = "iqdaIQDA"

CLAUSE_ENDS = ".!?;:\n"
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")

Transducer = dict[tuple[object, str], tuple[object, str]]


def _scoped(opener: str, reach: int, becomes: dict[str, str], alphabet: str) -> Transducer:
    """Rewrite symbols by ``becomes`` within ``reach`` words after an ``opener``; 0 reaches to the clause's end."""
    arcs: Transducer = {}
    states = range(max(reach, 1) + 1)
    for state in states:
        for symbol in alphabet:
            out = becomes.get(symbol, symbol) if state else symbol
            left = state if not reach else max(state - 1, 0)
            arcs[state, symbol] = (states[-1] if symbol == opener else left, out)
    return arcs


def compose(first: Transducer, second: Transducer, alphabet: str) -> Transducer:
    """The transducer that feeds each output of ``first`` to ``second``; states not reached are left out."""
    arcs: Transducer = {}
    waiting, seen = deque([(0, 0)]), {(0, 0)}
    names = {(0, 0): 0}
    while waiting:
        state = waiting.popleft()
        for symbol in alphabet:
            a, middle = first[state[0], symbol]
            b, out = second[state[1], middle]
            if (a, b) not in seen:
                seen.add((a, b))
                names[a, b] = len(names)
                waiting.append((a, b))
            arcs[names[state], symbol] = names[a, b], out
    return arcs


def grammar() -> Transducer:
    """Reported speech, then negation, then target, then offences alone ('' for any other word)."""
    wide = SYMBOLS + "qQdDaA"
    quoted = _scoped("r", 0, {"i": "q", "t": "Q"}, SYMBOLS)
    denied = _scoped("n", 3, {"i": "d", "t": "D"}, wide)
    aimed = _scoped("g", 4, {"i": "a", "t": "A"}, wide)
    only = {(0, s): (0, {"t": "I"}.get(s, s) if s in "itqQdDaA" else "") for s in wide}
    return compose(compose(compose(quoted, denied, SYMBOLS), aimed, SYMBOLS), only, SYMBOLS)


class ToxicityModel(NamedTuple):
    """Insults, stems of further ones, and the weight of each kind of match, of any match, and of none."""

    insults: frozenset[str]
    stems: tuple[str, ...]
    weights: np.ndarray


class Matcher:
    """Counts the matches of each kind in a text."""

    def __init__(self, insults: frozenset[str] = INSULTS, stems: tuple[str, ...] = ()):
        self.symbol = {w: s for words, s in ((REPORTS, "r"), (NEGATIONS, "n"), (TARGETS, "g"), (THREATS, "t"), (insults, "i"))
                       for w in words}
        self.stems = stems
        options = ["(?:" + "|".join(sorted(insults | THREATS)) + r")(?![^\W\d_])", *map(re.escape, stems)]
        self.any = re.compile(r"(?<![^\W\d_])(?:" + "|".join(options) + ")")
        self.arcs = grammar()

    def count(self, text: str) -> list[int]:
        found, text, at = [0] * len(KINDS), text.lower(), 0
        while hit := self.any.search(text, at):
            start = max(at, *(text.rfind(end, at, hit.start()) + 1 for end in CLAUSE_ENDS))
            end = _CLAUSE_END.search(text, hit.end())
            at = end.end() if end else len(text)
            state = 0
            for word in _WORD.finditer(text, start, at):
                symbol = self.symbol.get(word[0]) or ("i" if word[0].startswith(self.stems) else "-")
                state, out = self.arcs[state, symbol]
                if out:
                    found[KINDS.index(out)] += 1
        return found


def _inputs(counts: np.ndarray) -> np.ndarray:
    """Features of the logistic model: log counts by kind, whether there is any match, and a constant."""
    any_match = counts.sum(1, keepdims=True) > 0
    return np.hstack([np.log1p(counts), any_match, np.ones((len(counts), 1))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(counts: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method. The prior makes a match toxic and its absence not."""
    prior = np.r_[np.ones(len(KINDS)), 3.0, -3.0]
    if len(np.unique(labels)) < 2:
        return prior
    x, w = _inputs(counts), prior.copy()
    for _ in range(30):
        p = _logistic(x @ w)
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, x.T @ (labels - p) - ridge * (w - prior)), -3, 3)
    return w


def learn_insults(sample: DataFrame, min_share: float = 0.01, max_words: int = 1000) -> tuple[frozenset[str], tuple[str, ...]]:
    """Words, and beginnings of words, that many toxic texts of the sample have and hardly any other.

    A stem must occur in several word forms: copies of one toxic text repeat all of its words, but
    each in one form.
    """
    texts = sample.select("text", "label").distinct()
    toxic = texts.where("label = 1").count()
    often = F.col("bad") >= max(6, min_share * toxic)
    words = (texts.select("label", F.explode(F.array_distinct(
                F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), 1))).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n")))
    stems = (words.select("bad", "n", F.substring("word", 1, 4).alias("word"))
             .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("forms"))
             .where(often & (F.col("bad") >= 0.98 * F.col("n")) & (F.col("forms") >= 5)))
    found = (words.where(often & (F.col("bad") >= 0.9 * F.col("n"))).select("word", "bad", F.lit(False).alias("stem"))
             .union(stems.select("word", "bad", F.lit(True)))
             .orderBy(F.desc("bad"), "word").limit(max_words).collect())
    return frozenset(x.word for x in found if not x.stem), tuple(x.word for x in found if x.stem)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_train_docs: int = 10_000,
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn further insults and the weights from a bounded sample of labelled documents."""
    chosen = T.bounded_sample(labels, label_col, max_train_docs, id_col)
    sample = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("label", "text"))
    learned, stems = learn_insults(sample)
    insults = INSULTS | learned
    got = sample.mapInArrow(_count_matches(insults, stems), "label int, counts array<int>").toArrow()
    counts = np.array(got["counts"].to_pylist(), float).reshape(-1, len(KINDS))
    return ToxicityModel(insults, stems, fit_weights(counts, np.array(got["label"].to_pylist())))


def _count_matches(insults: frozenset[str], stems: tuple[str, ...]):
    def run(batches):
        count = Matcher(insults, stems).count
        for batch in batches:
            for first, texts in texts_of(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([count(x) for x in texts], pa.list_(pa.int32()))],
                    names=["label", "counts"])
    return run


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` and the number of matches for every document."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches):
        count = Matcher(model.insults, model.stems).count
        for batch in batches:
            for first, texts in texts_of(batch):
                counts = np.array([count(x) for x in texts], float)
                score = _logistic(_inputs(counts) @ model.weights)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.array(counts.sum(1).astype(np.int64))], names=["doc_id", "score", "predicted", "n_matches"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, score double, predicted int, n_matches long"))
