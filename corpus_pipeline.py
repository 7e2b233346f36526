"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns, whatever their names. Empty input produces
empty output. Handling of nulls, empty texts and duplicate rows is documented on each stage and its operator.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from closecast.llm import bpe
from closecast.llm.decontamination import drop_contaminated
from closecast.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from closecast.llm.pii import mask_personal_data
from closecast.llm.pii_training import fit_tagger
from closecast.llm.quality import QualityModel, drop_low_quality
from closecast.llm.queries import (
    BPE_FILE,
    read_table,
    resolve_tokenizer_path,
    training_labels,
)
from closecast.runtime import materialize, materialize_and_release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier. Null text is scored as empty. Without labels, all rows are kept."""
    return drop_low_quality(
        docs, QualityModel.fit(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster at 80% five-word shingle similarity. Texts without words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in at least 5% of their text. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and texts without PII are unchanged."""
    return mask_personal_data(docs, fit_tagger(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 digest of the decoded text for each row."""
    vocabulary = bpe.ByteLevelVocabulary(resolve_tokenizer_path(BPE_FILE))
    token_columns = {"token_ids": col("ids"), "n_tokens": size("ids").cast("long")}
    encoded = materialize(bpe.encode(docs, vocabulary)).withColumns(token_columns)
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(spark, partial(stage, spark, docs, sf_dir))
    return docs
