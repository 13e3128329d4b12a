"""URL filter: host and path rules, and a character language-model ratio for the rest.

Two smoothed variable-order Markov models are trained, one on URLs that the rules accept and one on
those they reject. Each predicts a byte from the up to ``ORDER`` bytes before it and falls back
smoothly to shorter contexts. A URL without a rule is judged by the difference of its
log-likelihoods divided by its length, against a threshold. One in ``CALIBRATION_FOLDS`` URLs with a rule
trains neither model: the threshold is calibrated on those, whose likelihoods are as moderate as those of
the URLs it will judge. If they lack one of the kinds, the threshold is 0: the likelier model decides.

Contexts are counted exactly, in tables that grow with the pages: a byte and those before it are
packed into one number. The difference that a byte makes depends on that number only, so it is
computed once for each and joined with the URLs. All tasks get a copy of the ``N_FREQUENT`` most
frequent ones, which saves most of the join and gives the same values. Null and empty URLs have a
difference of 0. If no accepted or no rejected URL is left to train on, every URL without a rule is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm import text as T

ORDER = 5
N_FREQUENT = 1 << 17
N_BINS = 400
CALIBRATION_FOLDS = 5
_BITS = 9  # of a byte, or 0 before the start of the URL
_BIN_RANGE = 4.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def held_out(url: Column) -> Column:
    """True for the URLs that calibrate instead of training; equal URLs go together."""
    return F.pmod(F.xxhash64(url), F.lit(CALIBRATION_FOLDS)) == 0


def _packed(part: T.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row of each byte, and the byte with the ``ORDER`` bytes before it, the nearest in the lowest bits."""
    n = len(part.data)
    rows = np.repeat(np.arange(part.rows), np.diff(part.starts))
    place = np.arange(n) - part.starts[rows]
    code = part.data.astype(np.int64) + 1
    packed = code.copy()
    for order in range(1, ORDER + 1):
        back = np.zeros(n, np.int64)
        back[order:] = code[:-order]
        back[place < order] = 0
        packed |= back << (_BITS * order)
    return rows, packed


def count_contexts(urls: DataFrame) -> DataFrame:
    """``packed, n, allow, block`` over all rows of ``url, verdict``: occurrences in all URLs and by verdict."""
    def run(batches):
        for batch in batches:
            verdicts = np.asarray(batch.column(1).to_pylist(), object)
            for part in T.slices(batch.column(0)):
                rows, packed = _packed(part)
                own = verdicts[part.first : part.last][rows]
                keys, at = np.unique(packed, return_inverse=True)
                counts = [np.bincount(at, which, len(keys)).astype(np.int64) for which in (None, own == "allow", own == "block")]
                for k in range(0, len(keys), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(x[k : k + 100_000]) for x in (keys, *counts)], names=names)

    names = ["packed", "n", "allow", "block"]
    return T.stored(urls.select("url", "verdict").mapInArrow(run, "packed long, n long, allow long, block long")
                    .groupBy("packed").agg(*(F.sum(c).alias(c) for c in names[1:])), "url-contexts")


def differences(contexts: DataFrame) -> DataFrame:
    """``packed, n, difference``: log-likelihood of the byte after its context, accepted minus rejected."""
    shorter = None
    for order in range(ORDER + 1):
        suffix = lambda length: F.col("packed").bitwiseAND(F.lit((1 << _BITS * length) - 1))
        alike = Window.partitionBy(F.shiftright("packed", _BITS))  # one row per byte that follows the context
        found = (contexts.groupBy(suffix(order + 1).alias("packed")).agg(*(F.sum(c).alias(c) for c in ("n", "allow", "block")))
                 .withColumns({f"all_{c}": F.sum(c).over(alike) for c in ("allow", "block")}))
        if shorter is None:
            found = found.withColumns({"p_allow": F.lit(1 / 256), "p_block": F.lit(1 / 256)})
        else:
            found = found.withColumn("suffix", suffix(order)).join(shorter, "suffix")
        p = {c: (F.col(c) + 2.0 * F.col(f"p_{c}")) / (F.col(f"all_{c}") + 2.0) for c in ("allow", "block")}
        shorter = found.select(F.col("packed").alias("suffix"), *(p[c].alias(f"p_{c}") for c in p))
    return T.stored(found.select("packed", "n", (F.log(p["allow"]) - F.log(p["block"])).alias("difference")), "url-differences")


def add_ratios(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with ``ratio``, the sum of the differences of its ``url`` per byte, stored without the URL."""
    top = table.orderBy(F.desc("n"), "packed").limit(N_FREQUENT).toArrow()
    order = np.argsort(top["packed"].to_numpy())
    frequent = rows.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy()[order] for c in ("packed", "difference")))
    others = [c for c in rows.columns if c != "url"]

    def run(batches):
        (keys, values), next_row = frequent.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in T.slices(batch.column(0)):
                at_row, packed = _packed(part)
                at = T.find(keys, packed)
                known = np.zeros(len(at))
                known[at >= 0] = values[at[at >= 0]]
                cuts = np.searchsorted(at_row[at < 0], np.arange(part.rows + 1)).astype(np.int32)
                made = [pa.array(np.arange(next_row, next_row + part.rows)), pa.array(np.diff(part.starts)),
                        pa.array(np.bincount(at_row, known, part.rows)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(packed[at < 0]))]
                next_row += part.rows
                own = [batch.column(k + 1).slice(part.first, part.rows) for k in range(len(others))]
                yield pa.RecordBatch.from_arrays([*own, *made], names=[*others, "_row", "_bytes", "_known", "_rare"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    summed = T.stored(rows.select("url", *others).mapInArrow(
        run, f"{kinds}, _row long, _bytes long, _known double, _rare array<long>"), "url-sums")
    rare = (summed.select("_row", F.explode("_rare").alias("packed")).join(table, "packed")
            .groupBy("_row").agg(F.sum("difference").alias("_more")))
    ratio = (F.col("_known") + F.coalesce("_more", F.lit(0.0))) / F.greatest("_bytes", F.lit(1))
    return T.stored(summed.drop("_rare").join(rare, "_row", "left").select(*others, ratio.alias("ratio")), "url-ratios")


def calibrate(rated: DataFrame) -> float:
    """Threshold with the least mean error rate of both kinds, from a histogram of all URLs held out of training."""
    width = 2 * _BIN_RANGE / N_BINS
    place = F.least(F.greatest((F.col("ratio") + _BIN_RANGE) / width, F.lit(0.0)), F.lit(N_BINS - 1.0)).cast("int")
    counts = {"allow": np.zeros(N_BINS), "block": np.zeros(N_BINS)}
    for row in rated.where("verdict is not null and held_out").groupBy("verdict", place.alias("bin")).agg(F.count("*").alias("n")).collect():
        counts[row.verdict][row.bin] = row.n
    good, bad = counts["allow"], counts["block"]
    if not good.any() or not bad.any():
        return 0.0
    lost = np.r_[0, np.cumsum(good)] / good.sum()  # good ones below each edge
    let_in = 1 - np.r_[0, np.cumsum(bad)] / bad.sum()
    error = lost + let_in
    best = np.flatnonzero(error <= error.min() + 1e-12)
    return float((best[0] + best[-1]) / 2 * width - _BIN_RANGE)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, ratio`` for every page; a rule's verdict comes first."""
    url = F.col("url")
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
            .withColumns({"host": url_host(url), "path": url_path(url)})
            .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "url", "host", "path", "fit.rule", "fit.verdict", held_out(url).alias("held_out")))
    contexts = count_contexts(rows.select("url", F.when(~F.col("held_out"), F.col("verdict")).alias("verdict")))
    if not all(contexts.agg(F.sum("allow"), F.sum("block")).first()):
        return rows.drop("url", "held_out").withColumns({"verdict": F.coalesce("verdict", F.lit("allow")), "ratio": F.lit(0.0)})
    rated = add_ratios(rows, differences(contexts))
    judged = F.when(F.col("ratio") >= calibrate(rated), "allow").otherwise("block")
    return rated.drop("held_out").withColumn("verdict", F.coalesce("verdict", judged))
