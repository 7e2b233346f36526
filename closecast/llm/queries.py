"""Queries that run each corpus operator on a full input table and return compact results for auditing and comparison."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    replace,
    sha2,
    size,
    substr,
    to_json,
    transform,
)

from closecast.llm import bpe, near_duplicates, nearest
from closecast.llm.decontamination import find_contamination
from closecast.llm.hard_negatives import mine_hard_negatives
from closecast.llm.hash_forest import find_approximate_neighbours
from closecast.llm.language import LanguageModel, identify_languages
from closecast.llm.periodic_runs import find_runs
from closecast.llm.pii import find_pii
from closecast.llm.pii_rules import PII_KINDS
from closecast.llm.pii_training import fit_tagger
from closecast.llm.quality import QualityModel, score_quality
from closecast.llm.sharding import assign_shards
from closecast.llm.token_counts import UnigramVocabulary, count_tokens

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def _in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership. A null ``doc_id`` yields null, excluding the row from both training and holdout sets."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _sha256_of_list(values: Column | str) -> Column:
    return sha2(array_join(values, ","), 256)


def training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% holdout fold."""
    return read_table(spark, input_dir, "labels").filter(~_in_fold(5, 0))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's probability of being high quality and flag those held out from training."""
    docs = read_table(spark, input_dir, "documents")
    scored = score_quality(
        docs, QualityModel.fit(docs, training_labels(spark, input_dir))
    )
    return scored.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.ByteLevelVocabulary(
        resolve_tokenizer_path(BPE_FILE, tokenizer_dir)
    )
    # JSON serialisation is the fastest way to format the ids as a comma-separated string.
    ids_csv = replace(substr(to_json("ids"), lit(2)), lit("]"))
    summary_cols = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(ids_csv, 256),
    }
    encoded = bpe.encode(
        read_table(spark, input_dir, "documents"), vocabulary
    ).withColumns(summary_cols)
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""
    docs = read_table(spark, input_dir, "documents")
    detections = find_pii(docs, fit_tagger(docs))
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_rule_spans, PII_KINDS),
        _sha256_of_list(format_spans(rule_spans)).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_added"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 13-grams and the benchmark items matched."""
    overlap = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    item_cols = [
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list("item_ids").alias("items_sha256"),
    ]
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def unigram_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and the tokens in their most probable unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, input_dir, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, input_dir, "documents"), similarity
    )


def top_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five others by inner product, after quantizing to steps of 1/256."""
    vectors = nearest.quantize(read_table(spark, input_dir, "embeddings"), 256)
    return nearest.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size. Null text is checksummed as an empty string."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    assigned = assign_shards(
        read_table(spark, input_dir, "documents"), 8, ["doc_id", checksum]
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def nearest_by_cosine(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every 50th embedding, find five approximate nearest neighbours among the others with an LSH forest."""
    vectors = read_table(spark, input_dir, "embeddings")
    return find_approximate_neighbours(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with five negatives each for every 100th labelled embedding, quantized to steps of 1/256."""
    vectors = nearest.quantize(embeddings, 256, keep=["vec_id", "label"])
    return mine_hard_negatives(vectors.filter(col("vec_id") % 100 == 0), vectors)


def run_summaries(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of all runs and of the collapsed text."""
    doc_runs = find_runs(docs)
    longest = get(
        "runs", array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return doc_runs.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
