from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import array, split

from closecast.llm import word_table
from closecast.llm.word_table import join_word_values


def test_each_word_is_computed_once_and_lookups_get_less_frequent_as_table_grows(
    spark, small_batches
):
    def make_solver():
        call_counter = count()
        return lambda words: pa.array(
            [
                [call_id, int(word)]
                for call_id, word in zip(repeat(next(call_counter)), words)
            ]
        )

    # Each document has 20 unique words and one shared word. Each bucket receives 200 requests in about 30 batches.
    words_expr = "array_append(sequence(20 * id + 1, 20 * id + 20), 0L)"
    docs_df = spark.range(0, 1400, 1, 1).selectExpr(
        "id AS doc_id", f"array_join({words_expr}::array<string>, ' ') AS text"
    )
    joined = (
        join_word_values(docs_df, split("text", " "), make_solver, block_words=100)
        .toArrow()
        .sort_by("doc_id")
    )
    call_ids, word_values = (
        np.array(joined["values"].to_pylist()).reshape(1400, 21, 2).transpose(2, 0, 1)
    )
    assert (
        word_values[:, :20].ravel().tolist() == list(range(1, 28_001))
        and not word_values[:, 20].any()
    )
    assert len(set(call_ids[:, 20])) == 1 and 2 <= call_ids.max() <= 10


def test_partition_count_scales_with_corpus_size_without_skew(
    spark, tmp_path, monkeypatch
):
    def make_solver():
        return lambda words: pa.array([[TaskContext.get().partitionId()]] * len(words))

    spark.range(0, 8000, 1, 1).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    ).write.parquet(f"{tmp_path}/docs")
    (file,) = tmp_path.glob("docs/*.parquet")
    monkeypatch.setattr(word_table, "BYTES_PER_BUCKET", file.stat().st_size // 12)
    joined_df = join_word_values(
        spark.read.parquet(str(file)), array("text"), make_solver
    )
    partition_sizes = np.bincount(np.ravel(joined_df.toArrow()["values"].to_pylist()))
    assert (
        len(partition_sizes) == 16
        and 400 < partition_sizes.min() <= partition_sizes.max() < 600
    )
