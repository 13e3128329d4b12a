"""Byte-level byte-pair encoding and decoding of whole texts.

A tokenizer file in the JSON format of the tokenizers library gives vocabulary, merges and added
tokens. Each piece of a text is a doubly linked list of symbols; a priority queue holds possible
merges by rank and position, and entries that an earlier merge made stale are skipped. Decoding
concatenates the vocabulary strings of the ids.

Pieces repeat, so each worker keeps the ids of recent ones in a table of bounded size.
A null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CACHED_PIECES = 600_000
_BITS, _MASK = 28, (1 << 28) - 1

#: Characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it up to the next white space: no token crosses such a border.
_CHUNKS = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: The split pattern of byte-level tokenizers.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder of one tokenizer file, given as its JSON text."""

    def __init__(self, model_json: str):
        spec = json.loads(model_json)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.byte_ids = [vocab[letter] for letter in letters]
        #: For each left id, the right ids it merges with: rank in the high bits, new id in the low ones.
        self.merges: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left]][vocab[right]] = rank << _BITS | vocab[left + right]
        self.added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        added_ids = set(self.added.values())
        self.strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in vocab.items() if i not in added_ids}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._split = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self._chunks = _Recent(self._encode_chunk)
        self._words = _Recent(lambda piece: array("I", self.merge(piece.encode())).tobytes())

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [*map(self.byte_ids.__getitem__, piece)]
        n = len(ids)
        if n < 2:
            return ids
        merges = self.merges
        queue = []  # the merge, and the position of its left symbol, as one number
        left = ids[0]
        for i in range(1, n):
            right = ids[i]
            if right in (found := merges[left]):
                queue.append(found[right] << _BITS | i - 1)
            left = right
        heapify(queue)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        ids.append(-1)
        while queue:
            entry = heappop(queue)
            i = entry & _MASK
            left, j = ids[i], after[i]
            if left < 0 or merges[left].get(ids[j]) != entry >> _BITS:
                continue  # stale: a neighbour has merged meanwhile
            left = ids[i] = entry >> _BITS & _MASK
            ids[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (right := ids[k]) in (found := merges[left]):
                    heappush(queue, found[right] << _BITS | i)
            h = before[i]
            if h >= 0 and left in (found := merges[ids[h]]):
                heappush(queue, found[left] << _BITS | h)
        return [x for x in ids if x >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        body = chunk[1:] if chunk[0] == " " else chunk
        if body.isalpha():
            return self._words[chunk]
        if chunk[-1] in ".," and body[:-1].isalpha():
            return self._words[chunk[:-1]] + self._words[chunk[-1]]
        return b"".join(map(self._words.__getitem__, _PIECES.findall(chunk)))

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._chunks.__getitem__, _CHUNKS.findall(text)))

    def encode_array(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit numbers."""
        if self._split and self._split.search(text):
            parts = self._split.split(text)
            found = b"".join(array("I", [self.added[x]]).tobytes() if i % 2 else self._encode_plain(x)
                             for i, x in enumerate(parts))
        else:
            found = self._encode_plain(text)
        return np.frombuffer(found, np.uint32)

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class LibraryCodec(BytePairCodec):
    """The same ids, with splitting and merging left to the tiktoken library, which is faster.

    That library merges in the order of ids, so the file's merges must be numbered in their order. Its
    splitting fails on very long runs of white space; texts with such a run are left to the plain codec.
    """

    LONGEST_SPACE = 100_000

    def __init__(self, model_json: str):
        super().__init__(model_json)
        made = [x & _MASK for _, x in sorted((y >> _BITS, y) for row in self.merges for y in row.values())]
        if made != sorted(made) or max(self.byte_ids) >= made[0]:
            raise ValueError("the merges of this tokenizer are not in the order of their ids")
        ranks = {s: i for i, s in self.strings.items() if i not in set(self.added.values())}
        self._long_space = re.compile(rf"(?<![{_SPACE}])[{_SPACE}]{{{self.LONGEST_SPACE}}}")
        self._library = tiktoken.Encoding("words", pat_str=_PIECES.pattern, mergeable_ranks=ranks, special_tokens={})

    def _encode_plain(self, text: str) -> bytes:
        if len(text) > self.LONGEST_SPACE and self._long_space.search(text):
            return super()._encode_plain(text)
        return array("I", self._library.encode_ordinary(text)).tobytes()


class _Recent(dict):
    """Values made on first use. Of bounded size: what was not used since the last half is dropped."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= MAX_CACHED_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


_codecs: dict[tuple[type, str], BytePairCodec] = {}


def codec(model_json: str, kind: type[BytePairCodec] = BytePairCodec) -> BytePairCodec:
    """The codec of a tokenizer file, built once in each Python process."""
    key = kind, hashlib.sha256(model_json.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = kind(model_json)
    return _codecs[key]


def read_model(path: str) -> str:
    """Text of a tokenizer file. Read by the driver and sent to the tasks, a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def texts_of(batch: pa.RecordBatch, column: int = 1, rows: int = 256) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, some rows at a time, with the number of the first; null gives ''."""
    for first in range(0, batch.num_rows, rows):
        yield first, [x or "" for x in batch.column(column).slice(first, rows).to_pylist()]


def encode_documents(docs: DataFrame, model_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text."""
    def run(batches):
        encode = codec(shared.value).encode
        for batch in batches:
            for first, texts in texts_of(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)),
                     pa.array([encode(x) for x in texts], pa.list_(pa.int32()))], names=["doc_id", "ids"])

    shared = docs.sparkSession.sparkContext.broadcast(model_json)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, ids array<int>"))


def decode_documents(encoded: DataFrame, model_json: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, text``: the text of every list of token ids; a null list gives an empty text."""
    def run(batches):
        decode = codec(shared.value).decode
        for batch in batches:
            texts = [decode(x.as_py() or []) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    shared = encoded.sparkSession.sparkContext.broadcast(model_json)
    id_type = encoded.select(id_col).schema[0].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"doc_id {id_type}, text string"))


def round_trip_digests(docs: DataFrame, model_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and return digests of both results.

    ``n_tokens``; ``ids_sha256``: SHA-256 of the decimal ids joined by commas; ``decoded_sha256``:
    SHA-256 of the decoded text in UTF-8.
    """
    def run(batches):
        own = codec(shared.value)
        decimal = {i: str(i) for i in own.strings}
        sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            for first, texts in texts_of(batch):
                counts, ids_sha, text_sha = [], [], []
                for text in texts:
                    ids = own.encode(text)
                    counts.append(len(ids))
                    ids_sha.append(sha(",".join(map(decimal.__getitem__, ids))))
                    text_sha.append(sha(own.decode(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(ids_sha), pa.array(text_sha)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    shared = docs.sparkSession.sparkContext.broadcast(model_json)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"))
