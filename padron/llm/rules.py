"""Quality rules: simple text counts, then a likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams of bytes are fitted: one on trusted target documents, one on
the whole raw corpus. A document's score is the mean over its n-grams of
``log(p_target / p_raw)``; documents below ``threshold`` go. The rule is deterministic: no
sampling, the same document always gets the same verdict under one model.

Raw counts come from every document, and trusted ones from every trusted document. Texts too short
for one n-gram, empty or null have a score of 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T

N_SLOTS = 1 << 16
GRAM_BYTES = 4
THRESHOLD = -0.3
PSEUDO_COUNT = 2.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def gram_slots(part: T.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each n-gram of bytes, and the row it belongs to; none spans two texts."""
    n = len(part.data) - GRAM_BYTES + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        code = code * np.uint32(257) + part.data[k : n + k]
    code = (code * np.uint32(2654435761)) >> np.uint32(16)
    lengths = np.maximum(np.diff(part.starts) - GRAM_BYTES + 1, 0)
    rows = np.repeat(np.arange(part.rows), lengths)
    firsts = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + part.starts[rows]
    return code[firsts].astype(np.int64), rows


def fit_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """``log(p_target / p_raw)`` per slot, drawn towards 0 where the trusted side could have few n-grams.

    ``trusted`` holds any number of ids in ``doc_id``. The raw side is counted where the texts are read. Only
    the trusted side needs a join, which moves the texts at every size alike. Each task counts its n-grams
    per slot, so at most ``N_SLOTS`` rows leave a task and reach the driver, however large the corpus.
    """
    def run(batches):
        counts = np.zeros(N_SLOTS, np.int64)
        for batch in batches:
            for part in T.slices(batch.column(0)):
                counts += np.bincount(gram_slots(part)[0], minlength=N_SLOTS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["slot", "n"])

    count = lambda texts, side: texts.select("text").mapInArrow(run, "slot long, n long").withColumn("side", F.lit(side))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = texts.join(trusted.select("doc_id").hint("merge"), "doc_id", "left_semi")
    on = lambda side: F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(side)
    got = count(texts, "raw").union(count(chosen, "target")).groupBy("slot").agg(on("raw"), on("target")).toArrow()
    raw, target = np.zeros(N_SLOTS), np.zeros(N_SLOTS)
    slots = got["slot"].to_numpy()
    raw[slots] = got["raw"].to_numpy()
    target[slots] = got["target"].to_numpy()
    if not target.any():  # nothing is trusted: no preference
        return np.zeros(N_SLOTS)
    expected = raw * (target.sum() / raw.sum())
    return np.log((target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def text_counts(part: T.Slice) -> dict[str, np.ndarray]:
    """Counts that describe each text.

    n_words; word_chars: code points inside words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words inside runs of
    three words that the text has twice or more.
    """
    found, split = T.words(part), T.lines(part)
    n, begins, ends = part.rows, part.starts[:-1], part.starts[1:]
    inside = ~T.WHITE[part.data] & ((part.data & 0xC0) != 0x80)
    full = np.zeros(len(split.rows), bool)
    full[np.searchsorted(split.begins, found.begins, "right") - 1] = True
    rows = split.rows[full]
    keys = T.range_hashes(part.data, split.begins[full], split.ends[full])
    own = T.mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(own, return_index=True)[1]
    return {
        "n_words": np.bincount(found.rows, minlength=n).astype(np.int64),
        "word_chars": T.sums_between(inside, begins, ends),
        "n_symbols": T.sums_between(_SYMBOLS[part.data], begins, ends),
        "n_dup_lines": (np.bincount(rows, minlength=n) - np.bincount(rows[first], minlength=n)).astype(np.int64),
        "n_repeat_words": np.bincount(found.rows, T.repeated_words(found), n).astype(np.int64),
    }


def judge_slice(part: T.Slice, ratio: np.ndarray, threshold: float = THRESHOLD) -> dict[str, np.ndarray]:
    """The counts, the n-gram score, and the verdict: ``base_failed`` by the counts, ``kept`` by both."""
    out = text_counts(part)
    slots, rows = gram_slots(part)
    n_grams = np.bincount(rows, minlength=part.rows)
    score = np.bincount(rows, ratio[slots], part.rows) / np.maximum(n_grams, 1)
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    return out | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}


def judge_documents(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD, **columns: str) -> DataFrame:
    """Counts, verdict and score for every document."""
    return T.map_texts(docs, lambda part: judge_slice(part, ratio, threshold),
                       "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, kept boolean, score double", **columns)


def keep_passing(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD,
                 text_col: str = "text") -> DataFrame:
    """The documents that pass, all columns unchanged."""
    return T.filter_texts(docs, lambda part: judge_slice(part, ratio, threshold)["kept"], text_col)
