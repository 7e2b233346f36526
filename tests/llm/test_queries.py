"""Tests for the corpus queries and pipeline, run against the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from closecast.llm import definitions, queries
from closecast.llm.pii_rules import PII_KINDS, rule_spans
from closecast.runtime import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents
from tests.support import SMALL, TINY, assert_same_rows, index_by_key, run_sql


@pytest.fixture(scope="module")
def docs() -> dict:
    return index_by_key(pq.read_table(f"{SMALL}/documents.parquet"), "doc_id")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(queries.resolve_tokenizer_path(queries.BPE_FILE)))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def held_out(result: dict, docs: dict, n_folds: int, fold: int) -> set[int]:
    expected = {
        doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in docs
    }
    assert {doc_id: row["held_out"] for doc_id, row in result.items()} == expected
    return set(filter(expected.get, expected))


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "top_inner_products"]
)
def test_query_matches_sql_definition(spark, name):
    assert_same_rows(
        getattr(queries, name)(spark, SMALL),
        run_sql(definitions.load_query(name), SMALL),
    )


def test_predicts_held_out_quality_labels(spark, docs):
    result = index_by_key(queries.quality_scores(spark, SMALL), "doc_id")
    labels = pq.read_table(f"{SMALL}/labels.parquet")
    held_out_ids = held_out(result, docs, 5, 0)
    held_out_labels = [
        label for label in labels.to_pylist() if label["doc_id"] in held_out_ids
    ]
    assert (
        np.mean(
            [
                result[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.97
    )


def test_predicts_held_out_languages(spark, docs):
    result = index_by_key(queries.document_languages(spark, SMALL), "doc_id")
    assert (
        np.mean(
            [
                result[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out(result, docs, 4, 2)
            ]
        )
        >= 0.99
    )


def test_token_digests_match_reference_tokenizer(spark, docs, tokenizer):
    token_ids = {
        doc_id: tokenizer.encode(doc["text"], add_special_tokens=False).ids
        for doc_id, doc in docs.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(docs[doc_id]["text"]),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert to_multiset(queries.bpe_round_trip(spark, SMALL)) == to_multiset(expected)


def test_pii_spans_include_rule_matches_and_injected_phone_numbers(
    spark, docs, tmp_path
):
    # Inject synthetic phone numbers in a format that no rule matches.
    injected = {
        doc_id: f"Call me at (201) 555-01{doc_id:02} or write. {docs[doc_id]['text']}"
        for doc_id in range(10)
    }
    docs = docs | {
        doc_id: docs[doc_id] | {"text": text} for doc_id, text in injected.items()
    }
    pq.write_table(
        pa.Table.from_pylist(list(docs.values())), tmp_path / "documents.parquet"
    )
    result = index_by_key(queries.personal_data_spans(spark, str(tmp_path)), "doc_id")
    for doc_id, doc in docs.items():
        row, rule_matches = result[doc_id], [
            f"{kind}:{start}:{end}" for kind, start, end in rule_spans(doc["text"])
        ]
        assert row["base_sha256"] == digest(",".join(rule_matches))
        assert [
            span for span in row["spans"].split(",") if span in rule_matches
        ] == rule_matches
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.startswith(kind) for span in rule_matches) for kind in PII_KINDS
        ]
    assert 0 < sum(row["n_added"] for row in result.values()) < 0.05 * len(docs)
    assert {
        doc_id for doc_id, row in result.items() if row["n_added"]
    } == injected.keys()


def test_shards_are_balanced_by_byte_size(spark, docs):
    result = queries.balanced_shards(spark, SMALL).toPandas()
    encoded = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert to_multiset(result.iloc[:, :4].itertuples(index=False)) == to_multiset(
        expected
    )
    assert result.groupby("shard")["size"].sum().to_numpy() == pytest.approx(
        [result["size"].sum() / 8] * 8, rel=0.005
    )


def test_each_stage_removes_its_injected_defect(spark, docs, tokenizer):
    labels = index_by_key(pq.read_table(f"{SMALL}/labels.parquet"), "doc_id")
    high_quality_docs = [
        docs[doc_id]["text"].split()
        for doc_id, label in labels.items()
        if label["quality"]
    ]
    text_a, text_b, text_c = [
        " ".join(reversed(words))
        for words in high_quality_docs
        if 200 < len(words) < 300
    ][:3]
    benchmark_text = max(
        pq.read_table(f"{SMALL}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    # Inject synthetic defects: low-quality text, a near-duplicate, benchmark contamination and an email address.
    injected = {
        -1: text_a.upper().replace(" ", "!! "),
        -2: f"{text_a} more",
        -3: f"{text_b} {benchmark_text}",
        -4: text_a,
    }
    injected[-5] = f"jo@example.org {text_c}"
    df = documents(
        spark,
        [
            *((doc_id, doc["text"]) for doc_id, doc in docs.items()),
            *injected.items(),
            *EDGE_CASE_ROWS,
        ],
    )

    input_dtypes = df.dtypes
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, SMALL))
        assert df.dtypes == input_dtypes
        retained_ids_by_stage.append(
            {row.doc_id for row in df.where("doc_id < 0").collect()}
        )
    assert retained_ids_by_stage == [{-2, -3, -4, -5}, {-3, -4, -5}, {-4, -5}, {-4, -5}]
    assert df.count() > 0.7 * len(docs) and df.where(
        "doc_id = -5"
    ).first().text.startswith("<EMAIL> ")

    encoded = corpus_pipeline.tokenize(spark, df, SMALL).collect()
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded]
    assert to_multiset(decoded) == to_multiset(df.select("doc_id", "text").fillna(""))


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{TINY}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )
