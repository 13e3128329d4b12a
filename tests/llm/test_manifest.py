"""The manifest against a plain recursive version, on sources of many sizes. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from padron.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(nodes, fanout):
    """The root, and for each node the digests before and after at every step."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
        for i, place in enumerate(at):
            run, own = runs[place // fanout], place % fanout
            steps[i].append(("".join(run[:own]), "".join(run[own + 1:])))
            at[i] = place // fanout
        nodes = [digest(*run) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("fanout,digits", [(2, 1), (2, 2), (3, 2), (16, 3)])
def test_manifest_equals_plain_trees(spark, monkeypatch, fanout, digits):
    for name, value in (("FANOUT", fanout), ("DIGITS", digits), ("BLOCK", fanout ** digits)):
        monkeypatch.setattr(manifest, name, value)
    sizes = {None: 3, "": 1, "a": 40, "b": 2, "Z": 9, "ñ": 17, "😀": 1, "～": 5}
    rows = [(n * 1000 + k * 7 % size, source, "es" if k % 3 else None, None if k % 5 == 0 else k, None if k % 4 == 0 else f"Té {k}" * (k % 3))
            for n, (source, size) in enumerate(sizes.items()) for k in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    docs = docs.withColumns({"rank": F.lit(1), "node": F.lit("x"), "copy": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))})
    found = {r.doc_id: r for r in manifest.prove_documents(docs, "copy").select(
        "*", manifest.fold(F.col("copy_leaf"), F.col("steps")).alias("folded")).collect()}
    assert len(found) == len(rows)
    by_source = {s: sorted(r for r in rows if r[1] == s) if s is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0])
                 for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {s: tree([leaf(r) for r in own], fanout) for s, own in by_source.items()}
    root, above = tree([t[0] for t in trees.values()], fanout)
    for n, (source, own) in enumerate(by_source.items()):
        for k, row in enumerate(own):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(row), trees[source][0], root)
            assert [tuple(s) for s in got.steps] == trees[source][1][k] + above[n]
            changed = row[0] % 2 == 0 and row[4] and row[4] != row[4].lower()
            assert (got.folded == root) == (not changed)


def test_small_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string")
    one = manifest.prove_documents(docs).collect()
    own = digest("1:1", "-", "-", "-", "-")
    assert [tuple(r) for r in one] == [(1, own, [], own, own)]
    assert manifest.prove_documents(docs.limit(0)).count() == 0
    same = manifest.prove_documents(docs.union(docs)).collect()
    assert [r.leaf for r in same] == [own, own] and {r.root for r in same} == {digest(own, own)}
