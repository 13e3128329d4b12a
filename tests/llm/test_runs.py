"""Lyndon words and periodic runs against versions that follow their definitions. All texts are made up."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from padron.llm import runs


def plain_lyndon(s):
    lengths = []
    for i in range(len(s)):
        end = next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s))
        lengths.append(end - i)
    return lengths


def plain_runs(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                own = words[i:j + q]
                if not any(own[p:] == own[:-p] for p in range(1, q)):
                    found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, size, q in found for i in range(start + q, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lyndon_lengths_follow_the_definition():
    rng = random.Random(1)
    for _ in range(400):
        kinds = rng.randint(1, 4)
        s = [rng.randint(1, kinds) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.5:
            s = (s[: rng.randint(1, 6)] * 40)[: len(s)] + s[:3]
        assert runs.lyndon_lengths(s, kinds + 1) == plain_lyndon(s), s


def random_text(rng):
    words = [rng.choice("abc") * rng.randint(1, 2) for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice("abxy") for _ in range(rng.randint(1, 9))]
        words += (unit * 30)[: rng.randint(1, 45)] + [rng.choice("abcé") for _ in range(rng.randint(0, 9))]
    return "".join(w + rng.choice([" ", "\n", "  ", "\t", " \r\n"]) for w in words)[: rng.choice([-1, 10_000])]


@pytest.mark.parametrize("least", [2, 6, 12])
def test_runs_follow_the_definition(spark, least):
    rng = random.Random(least)
    fibonacci, thue = ["a", "b"], ["a"]
    for _ in range(9):
        fibonacci = fibonacci + fibonacci[: len(fibonacci) * 5 // 8]
        thue += ["b" if x == "a" else "a" for x in thue]
    texts = [None, "", " \n ", "uno", "x " * 5000, " ".join(fibonacci), " ".join(thue), "漢 字 " * 7 + "漢", *[random_text(rng) for _ in range(150)]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in runs.find_runs(docs, least).collect()}
    digests = {r.doc_id: r for r in runs.run_digests(runs.find_runs(docs, least)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, 5000, 1)] if i == 4 else plain_runs(words, least)
        assert [tuple(r) for r in found[i].runs] == want
        assert found[i].collapsed == collapsed(words, want)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = digests[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(want), *best)
        assert row.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert row.runs_sha256 == sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(collapsed(words, want).encode()).hexdigest()


def test_extensions_are_exact():
    letters = np.array([1, 2, 1, 2, 1, 3, 1, 2, 1, 2, 1, 3, 9], np.uint64)
    own = runs._Extensions(letters, 13)
    assert own.right(np.array([0, 0, 5]), np.array([6, 2, 12])).tolist() == [6, 3, 0]
    assert own.left(np.array([6, 2, 1]), np.array([12, 4, 7])).tolist() == [6, 2, 1]
