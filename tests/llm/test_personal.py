"""Personal data against the plain patterns, and proposals that only the trees accept. All addresses and
numbers are made up."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from padron.llm import personal

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def check_digit_fits(digits):
    return sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (d > "4") for k, d in enumerate(reversed(digits))) % 10 == 0


def known(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and check_digit_fits(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def card(rng, right):
    while True:
        digits = "".join(rng.choices("0123456789", k=16))
        if check_digit_fits(digits) == right:
            return digits


def test_known_spans_equal_the_plain_patterns(spark):
    rng = random.Random(3)
    pieces = ["a@b.c", "@", ".", "x", "é", "😀", " ", "\n", "1", "22", "255", "300", "0", "+", "(", ")", "-", "4111 1111-1111 1111", "+34 912", "%", "1.2.3.4"]
    texts = [None, "", "@", "+", "a@b.c%x@y.z", "a@b@c.d..e", "1.2.3.4.5.6.7.8", "001.02.3.0255", "+1 (017) 555-7713%", "😀é +49 30 1234567."]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kind string").repartition(4)
    spans = personal.propose_spans(docs)
    rows = personal.span_digests(docs, personal.select_spans(spans, personal.SpanModel(None, {}))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = known(texts[row.doc_id] or "")
        assert row.spans == ",".join(want) and row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x.startswith(k) for x in want) for k in PLAIN]
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_very_long_texts(spark):
    address = "a." * 50_000 + "@" + "b." * 50_000
    texts = ["a" * 200_000, "1" * 200_000, "+ " * 50_000, address, "(" * 100_000, "1.1.1.1 " * 3000, "@" * 20_000]
    want = ["", "", "", f"email:0:{len(address) - 1}", "", ",".join(f"ip:{k}:{k + 7}" for k in range(0, 24_000, 8)), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = personal.select_spans(personal.propose_spans(docs), personal.SpanModel(None, {}))
    assert [r.spans for r in personal.span_digests(docs, known).orderBy("doc_id").collect()] == want


def test_trees_add_similar_spans_and_leave_other_numbers(spark):
    rng = random.Random(5)
    rows = [(k, f"palabra otra {card(rng, k % 2 == 0)} y más {rng.randint(1, 99)}.{k % 7}.{k % 5} el 2020-0{1 + k % 9}-1{k % 9} año {2000 + k % 20}") for k in range(300)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kind, r.start, r.end, r.known) for r in found) == [(k, "card", 13, 29, k % 2 == 0) for k in range(300)]


def test_every_proposal_counts_in_training(spark):
    place = F.xxhash64("doc_id", "kind", "start")
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("card").alias("kind"), F.lit(0).alias("start"), F.lit(1).alias("end"))
    rare = rows.withColumn("kind", F.lit("ip")).where(place > 2**62)
    spans = rows.union(rare).select("*", (F.col("doc_id") % 2 == 0).alias("known"),
                                    *[(F.col("doc_id") % 2).cast("double").alias(name) for name in personal._FEATURES])
    assert set(personal.train(spans).thresholds) == {"card", "ip"}


def test_one_span_of_an_island_is_added(spark):
    rng = random.Random(6)
    rows = [(k, f"tel +1 (017) 555-{1000 + k} o 1 (017) 555-{2000 + k} y {card(rng, True)}") for k in range(200)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for k in range(200):
        own = sorted((r.start, r.end) for r in found if r.doc_id == k)
        assert all(a[1] <= b[0] for a, b in zip(own, own[1:]))
