"""Every operator over a whole table of documents or pages, and the pipeline stage by stage. Results are held
against plain versions where there is one, and against labels that training did not see."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from padron.llm import bpe, queries


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    return folder, texts, labels


def run(spark, tables, query):
    rows = {r.doc_id: r for r in query(spark, tables[0]).collect()}
    assert set(rows) == set(tables[1])
    return rows


@pytest.mark.parametrize("query,label,folds,held,most_wrong", [
    (queries.score_quality, "quality", 3, 1, 0.03), (queries.score_toxicity, "toxic", 5, 0, 0.1)])
def test_scores_fit_labels_held_out(spark, tables, query, label, folds, held, most_wrong):
    rows = run(spark, tables, query)
    assert all(r.held_out == (remainder(i, folds) == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in rows.items())
    judged = [(rows[i].predicted, row[label]) for i, row in tables[2].items() if i in rows and rows[i].held_out and row[label] is not None]
    assert judged and sum(a != b for a, b in judged) <= most_wrong * len(judged)


def test_tokens_and_packing(spark, tables):
    import tokenizers

    library = tokenizers.Tokenizer.from_str(queries.tokenizer_model())
    encoded, pieces = run(spark, tables, queries.encode_and_decode), defaultdict(list)
    windows = defaultdict(list)
    for p in queries.pack_sequences(spark, tables[0]).collect():
        pieces[p.doc_id].append(p)
        windows[p.sequence_id].append((p.offset, p.length))
    for i, text in tables[1].items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = encoded[i]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == sha256((text or "").encode()).hexdigest()
        ids, at = [*ids, 1], 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at:at + p.length])
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(own))
            at += p.length
        assert at == len(ids)
    full = sum(n for window in windows.values() for _, n in window) / (2048 * len(windows))
    assert full > 0.95
    for window in windows.values():
        at = 0
        for offset, n in sorted(window):
            assert offset == at
            at += n
        assert at <= 2048


def test_rules_and_copies(spark, tables):
    kept = run(spark, tables, queries.judge_quality_rules)
    assert all(not r.kept for r in kept.values() if r.base_failed)
    good = [kept[i] for i, row in tables[2].items() if i in kept and row.quality == 1 and not kept[i].base_failed]
    bad = [kept[i] for i, row in tables[2].items() if i in kept and row.quality == 0]
    assert sum(r.kept for r in good) > 0.9 * len(good) and sum(r.kept for r in bad) < 0.3 * len(bad)
    groups = defaultdict(list)
    for i, text in tables[1].items():
        groups[text or ""].append(i)
    copies = run(spark, tables, queries.deduplicate_exactly)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(copies[i])[1:] == (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())


def test_passages_components_and_model(spark, tables):
    cleaned = run(spark, tables, queries.remove_shared_passages)
    removed = [i for i, r in cleaned.items() if r.text != tables[1][i]]
    assert removed and min(cleaned) not in removed
    for i in removed:
        rest = iter(tables[1][i].split("\n"))
        assert all(line in rest for line in cleaned[i].text.split("\n") if line)
    found = run(spark, tables, queries.find_near_duplicates)
    copies = run(spark, tables, queries.deduplicate_exactly)
    assert all(r.component_id <= i and found[r.component_id].kept for i, r in found.items())
    assert all(found[i].component_id == found[r.keep_id].component_id for i, r in copies.items() if found[i].n_shingles)
    scored = run(spark, tables, queries.score_language_model)
    held = [r for r in scored.values() if r.held_out]
    assert all(r.held_out == (remainder(i, 10) == 0) and r.n_known <= r.n_tokens for i, r in scored.items())
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.train_tokens for r in scored.values()} == {sum(r.n_tokens for r in scored.values() if not r.held_out)}


def test_urls_and_personal_data(spark, tables):
    rules = [("example.org", "/en/1", "block"), ("example.org", "/es/", "block"), ("org", "/", "allow"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables[0]}/pages.parquet").select("page_id", "url").collect()}
    found = {r.page_id: r for r in queries.filter_urls(spark, tables[0]).collect()}
    assert set(found) == set(urls)
    for i, r in found.items():
        fits = [x for x in rules if (r.host == x[0] or r.host.endswith("." + x[0])) and r.path.startswith(x[1])]
        best = max(fits, key=lambda x: (len(x[0]), len(x[1])), default=None)
        assert r.verdict in ("allow", "block") and (r.rule is None) == (best is None)
        if best:
            assert (r.rule, r.verdict) == (best[0] + best[1], best[2])
    personal = run(spark, tables, queries.find_personal_data)
    assert sum(r.n_email for r in personal.values()) == sum((tables[1][i] or "").count("@mail") for i in personal)


def test_pipeline_stage_by_stage(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    start = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == start.columns
        left = {r.doc_id for r in docs.collect()}
        assert left <= ids and left and (left == ids) == (name == "line dedup")
        ids = left
    codec = bpe.codec(queries.tokenizer_model())
    tokens = {r.doc_id: len(codec.encode(r.text or "")) + 1 for r in docs.collect()}
    packed = defaultdict(int)
    for p in corpus_pipeline.run(spark, folder).collect():
        packed[p.doc_id] += p.length
    assert packed == tokens
