"""Each operator applied to a whole table with production parameters.

Every function takes the session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import bpe, exact, katz, line_chunks, near_duplicates, packing, personal, quality, rules, toxicity, urls
from padron.llm.text import id_remainder

TOKENIZER = "byte_bpe_50k.json"

URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return (quality.score_documents(docs, model)
            .select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good, the target of the n-gram ratio."""
    return labels.where("quality = 1").select("doc_id")


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    docs = _table(spark, data_dir, "documents")
    ratio = rules.fit_ratio(docs, trusted_documents(_table(spark, data_dir, "labels")))
    return rules.judge_documents(docs, ratio)


def tokenizer_model(folder: str | None = None) -> str:
    """Text of the tokenizer file, from ``folder`` or the environment variable TOKENIZER_DIR."""
    return bpe.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_model())


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of packed training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_model())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def deduplicate_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document, by equality of whole texts."""
    return exact.find_copies(_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return (toxicity.score_documents(docs, model)
            .select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "n_matches"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def remove_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that a document of smaller id has too."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeats(docs, count_col="n_removed")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates of every document, and the one document of each that stays."""
    return near_duplicates.find_components(_table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model trained on nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = katz.score_documents(docs, docs.where(id_remainder("doc_id", 10) != 0))
    return scored.select("doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: the known kinds counted, and all spans."""
    docs = _table(spark, data_dir, "documents")
    return personal.span_digests(docs, personal.find_personal_data(docs))
