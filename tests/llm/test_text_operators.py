"""Text operators on small tables with odd rows. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from padron.llm import (bpe, exact, katz, line_chunks, near_duplicates, packing, quality, queries,
                        rules, toxicity, urls)
from padron.llm.text import slices, words

SYLLABLES = "ka lo mi ren tus vel dor pin sa gre".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


BASE = prose(1, 120)
ODD = [None, "", " \n\t ", "uno", "dos tres", "\n\n", "É漢字 <|endoftext|>  x\x1c\x85y", "a" * 50_000, "ab " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [BASE, BASE, BASE.replace("ka", "KA"), BASE + " mas", prose(2, 200), prose(2, 200) + "\n" + prose(3, 60),
                   prose(4, 30) + "\n" + prose(3, 60), "\n".join(prose(k, 12) for k in range(5, 12))]
    rows = [(i, t, "kept", 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double, ids long").repartition(3)


@pytest.fixture(scope="module")
def model_json():
    return bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def empty(docs):
    return docs.limit(0)


def test_codec_equals_library_and_decodes(spark, docs, model_json):
    import tokenizers

    library = tokenizers.Tokenizer.from_str(model_json)
    encoded = bpe.encode_documents(docs, model_json)
    back = by_id(bpe.decode_documents(encoded, model_json))
    ids = by_id(encoded)
    fast = bpe.codec(model_json, bpe.LibraryCodec)
    for row in docs.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert ids[row.doc_id].ids == expected == fast.encode(row.text or "")
        assert back[row.doc_id].text == library.decode(expected, skip_special_tokens=False) == (row.text or "")
    assert bpe.round_trip_digests(empty(docs), model_json).count() == 0


def test_packing_covers_every_token_once(docs, model_json):
    pieces = packing.pack_documents(docs, model_json, capacity=64, group_size=5).collect()
    codec = bpe.codec(model_json)
    for row in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        expected = np.array([*codec.encode(row.text or ""), 1], "<u4")
        assert b"".join(p.ids for p in own) == expected.tobytes() and {p.doc_tokens for p in own} == {len(expected)}
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert windows.get(p.sequence_id, 0) == p.offset
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 64


def plain_difference(sizes, n):
    """Differencing with whole lists of sums: merge the two partitions of largest spread until one is left."""
    parts = [(size, -k, [(size, (k,))] + [(0, ())] * (n - 1)) for k, size in enumerate(sizes)]
    serial = len(sizes)
    while len(parts) > 1:
        parts.sort(key=lambda x: x[:2])
        (*_, a), (*_, b) = parts.pop(), parts.pop()
        both = sorted([(x + y, i + j) for (x, i), (y, j) in zip(sorted(a, key=lambda x: -x[0]), sorted(b, key=lambda x: x[0]))], key=lambda x: -x[0])
        parts.append((both[0][0] - both[-1][0], -serial, both))
        serial += 1
    return [total for total, _ in parts[0][2]]


def test_differencing_equals_the_plain_version_and_comes_near_the_best():
    assert sorted(map(len, packing.difference([8, 7, 6, 5, 4], 2))) == [2, 3]
    rng = random.Random(2)
    for _ in range(200):
        sizes, n = [rng.randint(1, 99) for _ in range(rng.randint(1, 7))], rng.randint(1, 3)
        sums = [sum(sizes[i] for i in items) for items in packing.difference(sizes, n)]
        assert sorted(i for items in packing.difference(sizes, n) for i in items) == list(range(len(sizes)))
        spread = max(sums) - (min(sums) if len(sums) == n else 0)
        plain = plain_difference(sizes, n)
        assert spread == max(plain) - min(plain)
        best = min(max(sum(s for s, w in zip(sizes, deal) if w == k) for k in range(n)) for deal in product(range(n), repeat=len(sizes)))
        assert best <= max(sums) <= best * 4 / 3 + 1


def test_the_number_of_windows_rises_when_one_is_too_full():
    windows = packing.pack_group([7, 7, 7], 21)
    assert [sum(n for *_, n in w) for w in windows] == [21]
    rng = random.Random(3)
    for _ in range(100):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 30))]
        windows = packing.pack_group(sizes, 21)
        assert all(sum(n for *_, n in w) <= 21 for w in windows)
        pieces = sorted(piece for w in windows for piece in w)
        assert [sum(n for i, _, n in pieces if i == k) for k in range(len(sizes))] == sizes
        assert all(b[1] == a[1] + a[2] for a, b in zip(pieces, pieces[1:]) if a[0] == b[0])


@pytest.mark.parametrize("run", [" ", "\n", "a", "1", "!"])
def test_codecs_agree_on_very_long_runs(model_json, run):
    import tokenizers

    text = "x" + run * 1_500_000 + "a"
    assert (bpe.codec(model_json, bpe.LibraryCodec).encode(text)
            == tokenizers.Tokenizer.from_str(model_json).encode(text, add_special_tokens=False).ids)


def test_exact_copies(docs):
    found = by_id(exact.find_copies(docs.union(docs.where("doc_id = 4"))))
    assert (found[9].keep_id, found[10].keep_id, found[9].group_size, found[9].kept) == (10, 10, 2, False)
    assert found[0].keep_id == 1 and found[1].kept and found[4].group_size == 2
    assert exact.find_copies(empty(docs)).count() == 0


def test_cuckoo_index_grows_and_deletes():
    index = exact.CuckooIndex(4)
    digests = [zlib.crc32(str(i).encode()).to_bytes(4, "big") * 8 for i in range(2000)]
    for i, digest in enumerate(digests):
        index.add(digest, i)
        index.add(digest, i + 5000)
    assert sorted(index.entries()) == sorted((d, i + 5000, 2) for i, d in enumerate(digests))
    index.delete(index.find(digests[7]))
    assert index.find(digests[7]) == -1 and index.find(digests[8]) >= 0


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def test_sets_are_compared_alike_in_any_width_and_linked_into_a_forest():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.r_[base[rng.random(60) < 0.93], rng.integers(0, 2**63, k % 9, dtype=np.uint64)]) for k in range(50)]
    keys, rows, asked = np.concatenate(sets), np.repeat(np.arange(50), [len(x) for x in sets]), np.arange(0, 50, 3)
    want = np.array([[100 * len(np.intersect1d(sets[i], y)) >= 75 * len(np.union1d(sets[i], y)) for y in sets] for i in asked])
    assert want.any() and not want.all()
    for width in (7, 4096):
        assert (near_duplicates.similar_rows(keys, rows, 50, asked, width) == want).all()
    label = np.arange(50)
    for _ in range(50):
        for i, near in zip(asked, want):
            label[near] = label[i] = min(label[i], label[near].min())
    assert (near_duplicates.forest(want, asked) == label).all()


@pytest.mark.parametrize("cell_docs", [3, 1000])
def test_near_duplicates_against_all_pairs(spark, docs, monkeypatch, cell_docs):
    monkeypatch.setattr(near_duplicates, "CELL_DOCS", cell_docs)
    extra = spark.createDataFrame([(100 + k, " ".join(np.random.default_rng(k % 7).permutation(BASE.split())[: 40 + k]))
                                   for k in range(40)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(extra)
    sets = {r.doc_id: shingles(r.text) for r in both.collect()}
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = by_id(near_duplicates.find_components(both))
    assert {i: r.component_id for i, r in found.items()} == label
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(x) for i, x in sets.items()}
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates.find_components(empty(docs)).count() == 0


def test_shared_passages_are_removed_once(docs):
    found = by_id(line_chunks.remove_repeats(docs, count_col="n_removed"))
    old = by_id(docs)
    assert found[15].text == prose(4, 30) and found[15].n_removed == 1 and found[15].ids == 15
    assert found[14].text.endswith(prose(3, 60)) and found[10].text == "" and found[9].text == BASE
    assert all(found[i].text == old[i].text for i in [*range(9), 11, 12, 16])
    assert line_chunks.remove_repeats(empty(docs)).count() == 0


@pytest.mark.parametrize("n_lines", range(2, 13))
def test_shared_passages_of_short_lines_are_removed_whole(spark, n_lines):
    sizes = [60 // n_lines + 1 + (k % 3) for k in range(n_lines - 1)] + [5]
    sizes[0] += max(0, 51 - sum(sizes))
    passage = "\n".join(" ".join(f"p{k}w{j}" for j in range(n)) for k, n in enumerate(sizes))
    short = "\n".join(" ".join(f"s{k}w{j}" for j in range(7)) for k in range(7))  # 49 words
    own = lambda i, part: "\n".join(f"{part}{i} {prose(100 * i + k, 9)}" for k in range(4))
    rows = [(i, "\n".join([own(i, "a"), passage, own(i, "b"), short, own(i, "c")])) for i in range(1, 9)]
    found = by_id(line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), count_col="n_removed"))
    assert found[1].text == rows[0][1]
    for i in range(2, 9):
        assert found[i].text == "\n".join([own(i, "a"), own(i, "b"), short, own(i, "c")]) and found[i].n_removed == n_lines


def test_rule_counts(docs):
    found = by_id(rules.judge_documents(docs, np.zeros(rules.N_SLOTS)))
    for row in docs.collect():
        text = row.text or ""
        w = text.encode().split()
        runs = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        got = found[row.doc_id]
        assert (got.n_words, got.n_repeat_words, got.n_dup_lines) == (len(w), len(inside), len(lines) - len(set(lines)))
        assert got.word_chars == sum(len(x.decode()) for x in w)
        assert got.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_classifiers_separate_held_out_texts(spark):
    good = [(i, "\n".join(prose(1000 * i + k, 15) for k in range(4)), 1) for i in range(60)]
    bad = [(100 + i, "\n".join(prose(9000 * i + k, 15).replace(" ", "*** ") for k in range(4)), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.train(rows.select("doc_id", "text"), rows.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = quality.score_documents(rows, model).join(rows, "doc_id").where("doc_id % 2 = 1")
    assert scored.where("predicted != quality").count() == 0
    ratio = rules.fit_ratio(rows, rows.where("quality = 1 and doc_id % 2 = 0"))
    kept = rules.keep_passing(rows, ratio).groupBy("quality").count().collect()
    assert [(r.quality, r["count"]) for r in kept] == [(1, 60)]
    toxic = rows.selectExpr("doc_id", "if(doc_id < 30, concat(text, ' you idiot.'), text) text", "int(doc_id < 30) toxic")
    grammar = toxicity.train(toxic, toxic.where("doc_id % 2 = 0"))
    scored = toxicity.score_documents(toxic, grammar).join(toxic, "doc_id")
    assert scored.where("predicted != toxic").count() == 0


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_100).selectExpr("id doc_id", "'abcd' text", "1 quality")
    assert queries.trusted_documents(docs).count() == 20_100


def test_models_without_labels_score_odd_texts(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_documents(docs, quality.train(docs, none)).collect()} == {0.5}
    assert toxicity.score_documents(docs, toxicity.train(docs, none)).where("predicted = 1").count() == 0
    assert not rules.fit_ratio(docs, none).any()


def test_grammar_tells_kinds_of_matches():
    count = lambda text: {k: n for k, n in zip(toxicity.KINDS, toxicity.Matcher().count(text)) if n}
    assert count("What an idiot.") == {"i": 1} and count("You are an idiot!") == {"a": 1}
    assert count("He is not an idiot") != {"i": 1} and count("They said idiot. Fine") == {"q": 1}
    assert count("idiots' idiotic") == {"i": 1} and count("") == {}
    assert count("Fine. It said " + "word " * 500 + "idiot") == {"q": 1}
    assert count("It said so. " + "word " * 500 + "idiot; idiot") == {"i": 2}


@pytest.mark.parametrize("n_frequent,bucket_pairs", [(20, 1000), (500, 2_000_000), (1 << 20, 300), (1 << 20, 2_000_000)])
def test_language_model(spark, docs, monkeypatch, n_frequent, bucket_pairs):
    monkeypatch.setattr(katz, "N_FREQUENT", n_frequent)
    monkeypatch.setattr(katz, "BUCKET_PAIRS", bucket_pairs)
    rare = [(100 + k, " ".join(f"v{(k * j) % 3001} u{(k * j) % 3001}" for j in range(1, 200))) for k in range(1, 40)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(rare, "doc_id long, text string"))
    held_out = (13, 120)
    found = by_id(katz.score_documents(docs, docs.where(~docs.doc_id.isin(*held_out))))
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), "end"] for r in docs.collect()}
    seen = Counter(w for i, own in tokens.items() if i not in held_out for w in own)
    pairs = Counter(p for i, own in tokens.items() if i not in held_out for p in zip(["end", *own], own))
    total = sum(seen.values())
    single = lambda w: (seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))
    kinds = Counter(pairs.values())
    discount = katz.good_turing(np.array([kinds[r] for r in range(katz.MAX_DISCOUNTED + 2)], float))
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = n * (discount[n] if n <= katz.MAX_DISCOUNTED else 1) / seen[h]
    weight = {}
    for h, own in after.items():
        most = seen[h] / (seen[h] + 1)
        if (mass := sum(own.values())) > most:
            own.update({w: p * most / mass for w, p in own.items()})
        weight[h] = (1 - sum(own.values())) / (1 - sum(map(single, own)))
    for i, own in tokens.items():
        base = sum(log10(single(w)) for w in own)
        score = sum(log10(after.get(h, {}).get(w) or weight.get(h, 1) * single(w)) for h, w in zip(["end", *own], own))
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert found[i].score == pytest.approx(score)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in seen for w in own))
    assert {r.score for r in katz.score_documents(docs, empty(docs)).collect()} == {0.0}


def test_language_model_stores_no_pairs_of_the_scored_texts(docs, monkeypatch):
    tables, stored = {}, katz.T.stored
    monkeypatch.setattr(katz.T, "stored", lambda frame, name: tables.setdefault(name, stored(frame, name)))
    assert katz.score_documents(docs, docs).count() == docs.count()
    assert tables["token-scores"].where("keys is not null").count() == 0


def test_stored_tables_leave_no_shuffle_files(spark, docs):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {x for x in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in x}
    counts = docs.groupBy("text").count()
    counts.write.format("noop").mode("overwrite").save()
    others = files()
    katz.T.stored(counts, "counts")
    assert others and files() <= others


def test_url_rules_and_ratio(spark):
    rows = [(0, None), (1, "no scheme"), (2, "http://A.Example.org/es/1?x"), (3, "http://b.org/x#/es/"), (4, "http://org?/"),
            (5, "x://y.net/a://b/c"), (6, "http://xorg/a"), (7, "")]
    rows += [(10 + k, f"http://good{k}.org/read/{k}") for k in range(50)] + [(100 + k, f"http://b{k}.example.org/es/win{k}") for k in range(50)]
    own = [urls.Rule("org", "/", "allow"), urls.Rule("example.org", "/es/", "block")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), own).collect()}
    view = {k: (r.host, r.path, r.rule) for k, r in found.items()}
    assert view[0] == view[1] == view[7] == ("", "", None) and view[2] == ("a.example.org", "/es/1", "example.org/es/")
    assert view[3] == ("b.org", "/x", "org/") and view[4] == ("org", "", None) and view[5][:2] == ("y.net", "/a://b/c")
    assert view[6][2] is None and {r.verdict for r in found.values()} == {"allow", "block"}


@pytest.mark.parametrize("n_frequent", [50, 1 << 17])
def test_url_ratios_equal_those_of_exact_counts(spark, monkeypatch, n_frequent):
    monkeypatch.setattr(urls, "N_FREQUENT", n_frequent)
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789é", k=40)) for _ in range(1500)]
    rows = [(k, f"x://{('a.org', 'b.net', 'c.com')[k % 3]}/{name}") for k, name in enumerate(names)] + [(-1, None), (-2, "")]
    own = [urls.Rule("org", "/", "allow"), urls.Rule("net", "/", "block")]
    seen = {"allow": Counter(), "block": Counter()}
    steps = lambda url: [(k, (bytes(5) + url)[n + 5 - k : n + 5], url[n]) for n in range(len(url)) for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    aside = {r.page_id for r in pages.where(urls.held_out(pages.url)).collect()}
    assert 200 < len(aside) < 400
    for k, url in rows[:1500]:
        if k % 3 < 2 and k not in aside:
            for order, context, byte in steps(url.encode()):
                seen[("allow", "block")[k % 3]].update([(order, context), (order, context, byte)])
    found = {r.page_id: r for r in urls.judge_urls(pages, own).collect()}
    assert len(found) == len(rows) and found[-1].ratio == found[-2].ratio == 0
    for k, url in rows[:1500:7]:
        total = 0
        for kind, sign in (("allow", 1), ("block", -1)):
            for order, context, byte in steps(url.encode()):
                p = 1 / 256 if order == 0 else p
                p = (seen[kind][order, context, byte] + 2 * p) / (seen[kind][order, context] + 2)
                total += sign * log10(p) / log10(np.e) if order == 5 else 0
        assert found[k].ratio == pytest.approx(total / len(url.encode()), abs=1e-9)


def test_url_threshold_has_the_fewest_errors_on_held_out_urls(spark):
    rng = random.Random(3)
    rows = [(v, rng.gauss(0.3 if v == "allow" else -0.5, 0.4), k % 5 == 0) for k in range(3000) for v in (rng.choice(["allow", "block", None]),)]
    rows += [("block", 3.0, False)] * 5000  # in training, so without a say
    found = urls.calibrate(spark.createDataFrame(rows, "verdict string, ratio double, held_out boolean"))
    good, bad = ([x for v, x, held in rows if held and v == kind] for kind in ("allow", "block"))
    error = lambda limit: sum(x < limit for x in good) / len(good) + sum(x >= limit for x in bad) / len(bad)
    assert error(found) <= min(error(k / 50 - 4) for k in range(401)) + 1e-9
    assert urls.calibrate(spark.createDataFrame([("allow", 0.9, True), ("block", -0.9, False)], "verdict string, ratio double, held_out boolean")) == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), []).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_line_probabilities_equal_those_of_all_labellings(monkeypatch, block):
    monkeypatch.setattr(quality, "BLOCK_LINES", block)
    rng = np.random.default_rng(5)
    rows = np.repeat(np.arange(5), [1, 9, 4, 1, 7])
    scores, changes = rng.normal(0, 2, len(rows)), rng.normal(0, 1, (2, 2))
    found, joint = quality.chain_marginals(scores, rows, changes, pairs=True)
    pairs = np.zeros((2, 2))
    for row in range(5):
        own = scores[rows == row]
        labels = np.array(list(product((0, 1), repeat=len(own))))
        weight = np.exp(labels @ own + changes[labels[:, :-1], labels[:, 1:]].sum(1))
        weight /= weight.sum()
        assert found[rows == row] == pytest.approx(weight @ labels)
        for k in range(len(own) - 1):
            np.add.at(pairs, (labels[:, k], labels[:, k + 1]), weight)
    assert joint == pytest.approx(pairs)
    assert len(quality.chain_marginals(scores[:0], rows[:0], changes)[0]) == 0


def test_quality_of_very_many_lines_and_of_an_empty_table(spark):
    model = quality.LineCrf(np.full(quality.N_FEATURES, 0.1), np.eye(2), 8.0, -4.0)
    rows = spark.createDataFrame([(1, "\n" * 300_000), (2, None)], "doc_id long, text string")
    assert {r.doc_id for r in quality.score_documents(rows, model).collect() if 0 <= r.score <= 1} == {1, 2}
    assert quality.score_documents(rows.limit(0), model).count() == 0


def test_long_and_empty_slices():
    texts = pa.array([None, "x" * 3_000_000, "a b", ""])
    assert sum(len(words(part).hashes) for part in slices(texts, 10)) == 3
    assert sum(len(words(part).hashes) for part in slices(texts)) == 3
