"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

1. Generators propose spans. Strict patterns with a check (parts of an IP address, the check digit of a
   card number, the number of digits) give known data; loose patterns propose whatever looks similar, and
   their spans may overlap.
2. Boosted trees learn to tell the known data from the other proposals by format and context. They don't
   see what the checks look at, so a mistyped card number scores like a correct one.
3. Each kind has a threshold, calibrated on known data that the trees were not trained on, which all but
   ``MISSED`` of it reach. Other proposals that reach it are personal data too. Where those overlap, the
   best one counts; one that overlaps known data doesn't.

Known data always stays. Without known data of a kind, nothing is added to it. Only DataFrame functions
and Spark's own trees are used. Positions count code points from 0; ends are exclusive. A null or empty text
has no spans, and rows with a null id are left out. Intermediate tables go to the checkpoint folder.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.text import stored

KINDS = ("email", "ip", "card", "phone")
MISSED = 0.01
_CONTEXT = 16

# Stretches that hold all spans: around an @ up to white space, and digits with their punctuation.
_STRETCHES = {"@": r"(?<!\S)[^\s@]*+@\S*+", "0": r"[+0-9][+0-9 ().-]*+"}
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![^\s@<>\"'(),;:])[^\s@<>\"'(),;:]++@[^\s@<>\"'(),;:]++",
    "ip": r"(?<![0-9])[0-9]{1,4}(?: ?\. ?[0-9]{1,4}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ .-]{0,2}[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![0-9])[0-9](?:[ ().-]{0,3}[0-9]){6,14}(?![0-9])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_FEATURES = ["is_email", "is_ip", "is_card", "is_phone", "n_chars", "n_digits", "n_groups", "longest_group", "n_spaces",
             "n_dots", "n_dashes", "digits_before", "letters_before", "joined_before", "joined_after", "digits_after"]


class SpanModel(NamedTuple):
    """The trees, and the score that a proposal of each kind must reach."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]


def _matches(text: Column, pattern: str, **tags: str) -> Column:
    """All matches of a pattern in order, each with the length of the text since the last one and some text
    before and after it."""
    def described(gaps: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), lambda match, i: F.struct(
            *[F.lit(value).alias(name) for name, value in tags.items()], i.alias("number"), match.alias("match"),
            F.length(F.get(gaps, i)).alias("gap"), F.right(F.get(gaps, i), F.lit(_CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(_CONTEXT)).alias("after")))

    return F.transform(F.array(F.split(text, pattern)), described)[0]


def _start(*keys: str) -> Column:
    """Where a match begins: the gaps and matches up to it, without itself."""
    order = Window.partitionBy(*keys).orderBy("number")
    return F.sum(F.col("gap") + F.length("match")).over(order) - F.length("match")


def _passes(kind: Column, match: Column) -> Column:
    """The check of a strict match."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    value = lambda c: F.ascii(c) - 48
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(value(c))).otherwise(value(c)))
    check = F.aggregate(F.slice(each, 1, 19), F.lit(0), lambda total, x: total + x) % 10
    return (F.when(kind == "ip", match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.when(n.between(13, 19), check == 0).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def propose_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, kind, start, end, match, known`` and the features of every proposed span."""
    text = F.col("text")
    stretches = F.concat(*[_matches(text, pattern, stretch=name) for name, pattern in _STRETCHES.items()])
    rows = (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .where(text.rlike("[0-9@]")).select("doc_id", F.inline(stretches)).repartition("doc_id")
            .select("doc_id", "stretch", _start("doc_id", "stretch").alias("from"), F.col("match").alias("part"),
                    F.col("before").alias("further_before"), F.col("after").alias("further_after"))
            .where("stretch = '@' or length(regexp_replace(part, '[^0-9]', '')) > 3"))
    of = lambda kinds: F.concat(*[_matches(F.col("part"), patterns[kind], kind=kind, strict=name)
                                  for kind in kinds for name, patterns in (("yes", _STRICT), ("no", _LOOSE))])
    spans = rows.select("*", F.inline(F.when(F.col("stretch") == "@", of(KINDS[:1])).otherwise(of(KINDS[1:]))))
    match = F.col("match")
    spans = spans.select(
        "doc_id", "kind", (F.col("from") + _start("doc_id", "stretch", "from", "kind", "strict")).alias("start"), "match",
        F.when(F.col("strict") == "yes", _passes(F.col("kind"), match)).alias("known"),
        F.right(F.concat("further_before", "before"), F.lit(_CONTEXT)).alias("before"),
        F.left(F.concat("after", "further_after"), F.lit(_CONTEXT)).alias("after"))
    spans = (spans.where("known is null or known").groupBy("doc_id", "kind", "start", "match")
             .agg(F.coalesce(F.max("known"), F.lit(False)).alias("known"), F.max("before").alias("before"), F.max("after").alias("after")))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern))
    groups = F.regexp_extract_all("match", F.lit("[0-9]+"), 0)
    features = [*[F.col("kind") == kind for kind in KINDS], F.length(F.ltrim(match, F.lit("+"))), count(match, "[0-9]"), F.size(groups),
                F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), count(match, " "), count(match, r"\."), count(match, "-"),
                count("before", "[0-9]"), count("before", r"\p{L}"), F.col("before").rlike(r"[^\s+(]$"), F.col("after").rlike(r"^[^\s.,;)]"),
                count("after", "[0-9]")]
    return spans.select("doc_id", "kind", "start", (F.col("start") + F.length("match")).alias("end"), "match", "known",
                        *[value.cast("double").alias(name) for name, value in zip(_FEATURES, features)])


def train(spans: DataFrame, missed: float = MISSED) -> SpanModel:
    """Trees and thresholds from all proposed spans: one half, by a hash, trains the trees, and the known data of the
    other half sets the thresholds. Spans with equal features are one row, weighted by their number."""
    learn = F.pmod(F.xxhash64("doc_id", "kind", "start"), F.lit(2)) == 0
    counted = stored(spans.groupBy(learn.alias("learn"), "kind", F.col("known").cast("double").alias("label"), *_FEATURES)
                     .agg(F.count(F.lit(1)).cast("double").alias("weight")), "spans")
    if counted.where("learn").select("label").distinct().count() < 2:
        return SpanModel(None, {})
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(counted)
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, checkpointInterval=-1,
                          weightCol="weight").fit(vectors.where("learn"))
    known = _scored(counted.where("not learn and label = 1"), trees)
    lowest = (known.groupBy("kind").agg(F.percentile("score", F.lit(missed), F.col("weight").cast("long")).alias("score"))
              .collect())
    return SpanModel(trees, {row.kind: row.score for row in lowest})


def _scored(spans: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(spans)
    return trees.transform(vectors).select(*spans.columns, F.round(vector_to_array("probability")[1], 9).alias("score"))


def select_spans(spans: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id, kind, start, end, match, known, score`` of the spans that are personal data."""
    columns = ["doc_id", "kind", "start", "end", "match", "known", "score"]
    if model.trees is None:
        return spans.where("known").withColumn("score", F.lit(1.0)).select(*columns)
    limit = F.lit(None).cast("double")
    for kind, score in model.thresholds.items():
        limit = F.when(F.col("kind") == kind, F.lit(score)).otherwise(limit)
    found = _scored(spans, model.trees).where(F.col("known") | (F.col("score") >= limit)).select(*columns)
    # Overlapping spans form an island; islands are numbered by where a span begins after all earlier ones end.
    place = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    reach = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("apart", F.when(F.col("start") < reach, 0).otherwise(1)).withColumn("island", F.sum("apart").over(place))
    best = F.row_number().over(Window.partitionBy("doc_id", "island").orderBy(F.desc("known"), F.desc("score"), "start", F.desc("end"), "kind"))
    return found.withColumn("best", best).where("known or best = 1").select(*columns)


def find_personal_data(docs: DataFrame, **columns: str) -> DataFrame:
    """The spans of personal data in ``docs``; see ``select_spans``."""
    spans = stored(propose_spans(docs, **columns), "spans")
    return select_spans(spans, train(spans))


def span_digests(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One row per document: number of known spans of each kind, a digest of them, and the list of all spans
    as ``kind:start:end`` by kind and start."""
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    written = F.concat_ws(":", "kind", "start", "end")
    listed = (found.groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct(number.alias("kind"), "start", "end", "known", written.alias("text")))).alias("spans"),
                   *[F.count_if(F.col("known") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS]))
    text = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda x: x["text"]), ","), F.lit(""))
    return (docs.select("doc_id").join(listed, "doc_id", "left")
            .select("doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                    F.sha2(text(F.filter("spans", lambda x: x["known"])), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")))
