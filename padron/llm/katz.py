"""Language-model scores of texts under a Katz back-off model trained on the corpus.

Words are A-Z lower-cased, and each text ends with an end token; the first word follows an end
token too. A token's probability depends on the token before it, its history:

* pairs seen in training get their Good-Turing discounted relative frequency;
* other pairs back off to the smoothed counts of single tokens, with a weight per history that makes
  the probabilities of each history sum to exactly 1. A history never seen has weight 1.

All pairs of the training texts are counted. A pair of frequent tokens is one number, made of the tokens'
places among the ``N_FREQUENT`` most frequent ones. Tasks sort these numbers, deal them to buckets and write
only the steps between them, compressed; so a pair costs two or three bytes on its way. Pairs of a token that
follows very many others are spread over all buckets. Pairs with a rarer token are rows of ordinary tables,
which grow with the corpus, and are joined with the texts. Only the table of frequent tokens goes to all tasks.

The tables between steps go to the session's checkpoint folder. A null or empty text is the end token alone.
An empty training set gives every token the same probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T

N_FREQUENT = 1 << 20
ID_BITS = 20
BUCKET_PAIRS = 2_000_000
ROW_BITS = 14
END = np.uint64(0xE4D0F7E87)
SMOOTHING = 0.1
MAX_DISCOUNTED = 5


def tokens(part: T.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every token of a slice in order, with the end token of each row."""
    found = T.words(part, lower=True)
    ends = np.searchsorted(found.rows, np.arange(part.rows), "right")
    return np.insert(found.hashes, ends, END), np.insert(found.rows, ends, np.arange(part.rows))


def histories(hashes: np.ndarray) -> np.ndarray:
    """Hash of the token before each token; whole texts follow each other, so a text starts after an end."""
    return np.r_[END, hashes[:-1]] if len(hashes) else hashes


def pair_keys(history: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key per pair, the same as ``PAIR_KEY`` in SQL."""
    return hashes ^ (history << np.uint64(1) | history >> np.uint64(63))


PAIR_KEY = "token ^ (shiftleft(history, 1) | shiftrightunsigned(history, 63))"


def good_turing(n: np.ndarray) -> np.ndarray:
    """Discount of pairs seen 0 to MAX_DISCOUNTED times; ``n[r]`` pairs were seen r times."""
    k = MAX_DISCOUNTED
    out = np.ones(k + 1)
    if n[1] and (top := (k + 1) * n[k + 1] / n[1]) < 1:
        for r in range(1, k + 1):
            if n[r]:
                ratio = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top)
                out[r] = ratio if 0 < ratio < 1 else 1.0
    return out


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, n`` over all texts, stored."""
    def run(batches):
        for batch in batches:
            found = [np.unique(tokens(part)[0], return_counts=True) for part in T.slices(batch.column(0))]
            hashes, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
            for k in range(0, len(hashes), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[k : k + 100_000].view(np.int64)), pa.array(n[k : k + 100_000])], names=["token", "n"])

    counted = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return T.stored(counted, "token-counts")


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    wide = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * wide, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(wide, size).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(data, size, np.uint64), dtype=np.uint64)


class Model(NamedTuple):
    """The frequent tokens by hash: how often each was seen, and as a history its log10 back-off weight and
    scale. Then the sum of all smoothed counts, the discounts, and the number of buckets."""

    hashes: np.ndarray
    n: np.ndarray
    weight: np.ndarray
    scale: np.ndarray
    everything: float
    discounts: np.ndarray
    n_buckets: int

    def pairs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each token, whether it and the one before are frequent, and the keys of those pairs."""
        at = T.find(self.hashes, hashes)
        before = np.r_[T.find(self.hashes, np.array([END])), at[:-1]]
        common = (at >= 0) & (before >= 0)
        return at, common, (before[common] << ID_BITS | at[common]).astype(np.uint64)

    def dealt(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Buckets and the places of their keys, in order."""
        history = keys >> np.uint64(ID_BITS)
        hot = self.n[history.astype(np.int64)] > BUCKET_PAIRS // 4
        bucket = (T.mix(np.where(hot, keys, history)) % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.n_buckets + 1))
        return ((k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)

    def kept(self, n: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return n * self.discounts[np.minimum(n, len(self.discounts) - 1)]

    def gains(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """log10 of each pair's probability over what backing off would give."""
        history, token = (keys >> np.uint64(ID_BITS)).astype(np.int64), (keys & np.uint64((1 << ID_BITS) - 1)).astype(np.int64)
        return (np.log10(self.kept(n)) + self.scale[history] - self.weight[history]
                - np.log10(self.n[token] + SMOOTHING) + np.log10(self.everything))


_BLOCK = "bucket int, size int, keys binary, ns binary"


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch in which the columns that aren't given are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
                                      schema=schema)


def count_pairs(docs: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """Pairs of frequent tokens as one stored block per bucket, and all others as ``history, token, n``."""
    schema = pa.schema([("bucket", pa.int32()), ("size", pa.int32()), ("keys", pa.binary()), ("ns", pa.binary()),
                        ("history", pa.int64()), ("token", pa.int64()), ("n", pa.int64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def blocks(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        made = [(k, len(at), pack_keys(found[at]), pack(n[at].astype(np.uint32))) for k, at in shared.value.dealt(found)]
        return _rows(schema, **dict(zip(("bucket", "size", "keys", "ns"), zip(*made)))) if made else _rows(schema, n=[])

    def run(batches):
        for batch in batches:
            keys, size = [], 0
            for part in T.slices(batch.column(0)):
                hashes = tokens(part)[0]
                _, common, own = shared.value.pairs(hashes)
                keys.append(own)
                size += len(own)
                if size > BUCKET_PAIRS:
                    yield blocks(keys)
                    keys, size = [], 0
                if not common.all():
                    history, token = histories(hashes)[~common], hashes[~common]
                    _, first, n = np.unique(pair_keys(history, token), return_index=True, return_counts=True)
                    yield _rows(schema, history=history[first].view(np.int64), token=token[first].view(np.int64), n=n)
            if size:
                yield blocks(keys)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys, at = np.unique(np.concatenate([unpack_keys(r["keys"], r["size"]) for r in rows]), return_inverse=True)
        n = np.bincount(at, np.concatenate([unpack(r["ns"], r["size"], np.uint32) for r in rows])).astype(np.int64)
        return pa.table({"bucket": pa.array([rows[0]["bucket"]], pa.int32()), "size": pa.array([len(keys)], pa.int32()),
                         "keys": pa.array([pack_keys(keys)]), "ns": pa.array([pack(n)])})

    found = T.stored(docs.select("text").mapInArrow(run, f"{_BLOCK}, history long, token long, n long"), "pair-counts")
    frequent = found.where("size > 0").select("bucket", "size", "keys", "ns").groupBy("bucket").applyInArrow(merge, _BLOCK)
    others = found.where("history is not null").groupBy("history", "token").agg(F.sum("n").alias("n"))
    return T.stored(frequent, "pair-blocks"), others


def _per_block(pairs: DataFrame, make: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """The rows that ``make`` returns for the keys and counts of each block."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                made = make(unpack_keys(row["keys"], row["size"]), unpack(row["ns"], row["size"], np.int64))
                yield pa.RecordBatch.from_pydict(made)

    return pairs.mapInArrow(run, schema)


def fit(training: DataFrame) -> tuple[Model, DataFrame, DataFrame, DataFrame]:
    """The model of ``text``: frequent tokens, blocks of their pairs, and tables of all tokens and of other pairs.

    Tokens have ``token, n, weight``: log10 of the back-off weight after this token. Other pairs have
    ``pair, gain``: log10 of the pair's probability over what backing off would give.
    """
    spark = training.sparkSession
    counts = count_tokens(training)
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(N_FREQUENT).toArrow()
    hashes, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order, none = np.argsort(hashes), np.zeros(len(n))
    model = Model(hashes[order], n[order], none, none, n_train + SMOOTHING * (n_distinct + 1), np.ones(1), 1 + n_train // BUCKET_PAIRS)
    frequent, others = count_pairs(training, model)
    others = T.stored(others.join(counts.select("token", F.col("n").alias("n_token")), "token"), "pair-rows")

    few = lambda keys, n: dict(zip(("n", "pairs"), np.unique(n[n <= MAX_DISCOUNTED + 1], return_counts=True)))
    seen = np.zeros(MAX_DISCOUNTED + 2)
    singles = others.where(F.col("n") <= MAX_DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("pairs"))
    for row in _per_block(frequent, few, "n long, pairs long").union(singles).groupBy("n").agg(F.sum("pairs")).collect():
        seen[row[0]] = row[1]
    model = model._replace(discounts=np.r_[good_turing(seen), 1.0])
    shared = spark.sparkContext.broadcast(model)

    def per_history(keys: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        own = shared.value
        history, token = (keys >> np.uint64(ID_BITS)).astype(np.int64), (keys & np.uint64((1 << ID_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, history[1:] != history[:-1]])
        return {"token": own.hashes[history[first]].view(np.int64), "kept": np.add.reduceat(own.kept(n), first),
                "seen": np.add.reduceat(own.n[token] + SMOOTHING, first)}

    discounts = F.array(*map(F.lit, model.discounts.tolist()))
    kept = F.col("n") * F.coalesce(F.get(discounts, F.col("n").cast("int")), F.lit(1.0))
    sums = (others.select(F.col("history").alias("token"), kept.alias("kept"), (F.col("n_token") + SMOOTHING).alias("seen"))
            .union(_per_block(frequent, per_history, "token long, kept double, seen double"))
            .groupBy("token").agg(F.sum("kept").alias("kept"), F.sum("seen").alias("seen")))
    total, spare = F.col("n"), 1 / (F.col("n") + 1)
    left = 1 - F.col("kept") / total
    bare = left < spare  # nothing was discounted: set one count aside
    words = T.stored(counts.join(sums, "token").select(
        "token", "n", F.log10(F.when(bare, spare).otherwise(left) * model.everything
                              / F.greatest(model.everything - F.col("seen"), F.lit(SMOOTHING))).alias("weight"),
        F.log10(F.when(bare, (1 - spare) / F.col("kept")).otherwise(1 / total)).alias("scale")), "token-weights")
    own = words.orderBy(F.desc("n"), "token").limit(N_FREQUENT).toArrow()
    order = np.argsort(own["token"].to_numpy().view(np.uint64))
    model = model._replace(**{name: own[name].to_numpy()[order] for name in ("weight", "scale")})
    gain = (F.log10(kept) + F.col("scale") - F.col("weight") - F.log10(F.col("n_token") + SMOOTHING) + float(np.log10(model.everything)))
    gains = (others.join(words.select(F.col("token").alias("history"), "weight", "scale"), "history")
             .select(F.expr(PAIR_KEY).alias("pair"), gain.alias("gain")))
    return model, frequent, words, T.stored(gains, "pair-gains")


def _answered(made: DataFrame, pairs: DataFrame, shared) -> DataFrame:
    """``made`` with blocks of gains in place of those of pairs; its rows of texts pass unchanged.

    Blocks ``base, bucket, size, keys, rows, ns`` are the pairs of some texts in one bucket. Each meets its
    bucket's pairs once and leaves ``base, size, rows, gains``. Texts travel in buckets below 0, so that
    the blocks of all texts are written once only, for this shuffle.
    """
    def look_up(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        rows = table.select(["base", "size", "keys", "rows", "ns"]).to_pylist()
        out = {"base": [], "size": [], "rows": [], "gains": []}
        for own in (r for r in rows if r["base"] is None):
            keys = unpack_keys(own["keys"], own["size"])
            gains = shared.value.gains(keys, unpack(own["ns"], own["size"], np.int64))
            for r in rows:
                if r["base"] is not None:
                    at = T.find(keys, unpack_keys(r["keys"], r["size"]))
                    gain = np.where(at >= 0, gains[at], 0) * unpack(r["ns"], r["size"], np.uint32)
                    row, place = np.unique(unpack(r["rows"], r["size"], np.uint16), return_inverse=True)
                    for name, value in zip(out, (r["base"], len(row), pack(row), pack(np.bincount(place, gain)))):
                        out[name].append(value)
        return pa.Table.from_batches([_rows(table.schema, **out)])

    both = made.unionByName(pairs, allowMissingColumns=True)
    return both.groupBy("bucket").applyInArrow(look_up, both.schema)


def _sums_per_text(blocks: DataFrame) -> DataFrame:
    """``row, gain``: the gains of each text, added up over its blocks."""
    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        row = np.concatenate([unpack(r["rows"], r["size"], np.uint16) for r in rows])
        total = np.bincount(row, np.concatenate([unpack(r["gains"], r["size"], np.float64) for r in rows]))
        return pa.table({"row": rows[0]["base"] + np.arange(len(total)), "gain": total})

    return blocks.select("base", "size", "rows", "gains").groupBy("base").applyInArrow(add_up, "row long, gain double")


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of ``docs`` under a model of ``training``.

    ``doc_id``; ``n_tokens``; ``n_known``: tokens seen in training; ``train_tokens``; ``base_score``:
    log10 probability under smoothed single-token counts; ``score``: under the back-off model.

    A text's tokens are also its histories, so its score is its base score, plus the back-off weights
    of its tokens, plus the gains of its pairs seen in training.
    """
    model, pairs, known, gains = fit(training.select(F.col(text_col).alias("text")))
    n_train = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    longs = pa.list_(pa.int64())
    kinds = {"row": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "single": pa.float64(), "more": pa.float64(), "rare": longs,
             "rare_pairs": longs, "base": pa.int64(), "bucket": pa.int64(), "size": pa.int32(), "keys": pa.binary(), "rows": pa.binary(), "ns": pa.binary(),
             "gains": pa.binary()}

    def run(batches):
        own, next_id = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field(0).type), *kinds.items()])
            for first in range(0, batch.num_rows, 10_000):
                some = batch.slice(first, 10_000)
                for part in T.slices(some.column(1), 4 * T.SLICE_BYTES):
                    hashes, rows = tokens(part)
                    at, common, keys = own.pairs(hashes)
                    n_rows, found = part.rows, at >= 0
                    single, more = np.zeros(len(at)), np.zeros(len(at))
                    single[found] = np.log10(own.n[at[found]] + SMOOTHING)
                    more[found] = own.weight[at[found]]
                    others = pair_keys(histories(hashes), hashes)
                    rest = lambda values, missing: pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(rows[missing], np.arange(n_rows + 1)).astype(np.int32)), pa.array(values[missing].view(np.int64)))
                    yield _rows(schema, doc_id=some.column(0).slice(part.first, n_rows), row=np.arange(next_id, next_id + n_rows),
                                bucket=np.full(n_rows, -1 - next_id),
                                n_tokens=np.bincount(rows, minlength=n_rows), n_known=np.bincount(rows, found, n_rows).astype(np.int64),
                                single=np.bincount(rows, single, n_rows), more=np.bincount(rows, more, n_rows),
                                rare=rest(hashes, ~found), rare_pairs=rest(others, ~common))
                    placed, n = np.unique(keys << np.uint64(ROW_BITS) | rows[common].astype(np.uint64), return_counts=True)
                    keys, row = placed >> np.uint64(ROW_BITS), (placed & np.uint64((1 << ROW_BITS) - 1)).astype(np.uint16)
                    made = [(next_id, k, len(x), pack_keys(keys[x]), pack(row[x]), pack(n[x].astype(np.uint32))) for k, x in own.dealt(keys)]
                    if made:
                        yield _rows(schema, **dict(zip(("base", "bucket", "size", "keys", "rows", "ns"), zip(*made))))
                    next_id += n_rows

    columns = ("row long, n_tokens long, n_known long, single double, more double, rare array<long>, rare_pairs array<long>, "
               "base long, bucket long, size int, keys binary, rows binary, ns binary, gains binary")
    asked = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .mapInArrow(run, f"doc_id {id_type}, {columns}"))
    made = T.stored(_answered(asked, pairs, shared), "token-scores")
    scored = made.where("row is not null")
    rare = (scored.select("row", F.explode("rare").alias("token")).join(known, "token", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum("weight").alias("rare_weight"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum")))
    gained = (scored.select("row", F.explode("rare_pairs").alias("pair")).join(gains, "pair").select("row", "gain")
              .union(_sums_per_text(made.where("base is not null"))).groupBy("row").agg(F.sum("gain").alias("gain")))
    or_0 = lambda name: F.coalesce(name, F.lit(0.0))
    base = F.col("single") + or_0("rare_sum") - F.col("n_tokens") * float(np.log10(model.everything))
    return (scored.join(rare, "row", "left").join(gained, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(n_train)).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("more") + or_0("rare_weight") + or_0("gain")).alias("score")))
