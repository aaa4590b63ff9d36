"""Test corpus queries on the sample dataset against reference SQL, brute-force results or held-out labels."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from taplake.llm import queries
from taplake.llm.tables import read_corpus_table
from taplake.llm.training import is_held_out
from taplake.sql_specs import load_spec
from tests.llm import brute_force
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.license_findings, "license_family_places"),
        (queries.benchmark_overlap, "benchmark_overlap"),
    ],
)
def test_scans_match_reference_sql_and_run_in_jvm(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample}/{name}.parquet'"
            )
        expected = connection.sql(load_spec(statement))
        result_df = query(spark, sample)
        assert collect_tuples(result_df, *expected.columns) == sorted(
            expected.fetchall()
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample, sample_texts
):
    expected = []
    for doc_id, ids in brute_force.token_ids(
        sample_texts, queries.TRAINING_TOKENIZER
    ).items():
        chunks = np.split(np.array([*ids, 1], "<u4"), range(4096, len(ids) + 1, 4096))
        expected += [
            (doc_id, i, i * 4096, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed = queries.packed_pieces(spark, sample).collect()
    assert sorted(chunk[:5] for chunk in packed) == sorted(expected)
    seq_lengths = brute_force.get_sequence_lengths(packed)
    assert (
        max(seq_lengths) <= 4096
        and len(seq_lengths) <= 1.005 * sum(seq_lengths) / 4096 + 1
    )


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, sample, sample_rows, tmp_path, query, label, threshold
):
    scores = {row.doc_id: row for row in query(spark, sample).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scores.values()
    )
    for label_value in (0, 1):
        rows = [
            scores[row["doc_id"]]
            for row in sample_rows("labels")
            if row[label] == label_value
        ]
        assert (
            np.mean([row.predicted == label_value for row in rows if row.held_out])
            >= 0.9
        )

    flipped_label = F.when(is_held_out(F.col("doc_id")), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    read_corpus_table(spark, sample, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = read_corpus_table(spark, sample, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.doc_id: row for row in query(spark, str(tmp_path)).collect()} == scores


def test_sharding_preserves_all_texts(spark, sample, sample_texts):
    encoded = {
        doc_id: (text or "").encode() for doc_id, text in sorted(sample_texts.items())
    }
    actual = collect_tuples(
        queries.sharded_documents(spark, sample), "doc_id", "n_bytes", "text_crc32"
    )
    assert actual == [
        (doc_id, len(data), zlib.crc32(data)) for doc_id, data in encoded.items()
    ]


def test_nearest_embeddings_have_exact_distances_and_high_recall(
    spark, sample, sample_rows
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in sample_rows("embeddings")
        if row["embedding"]
    }
    expected = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = collect_tuples(queries.nearest_embeddings(spark, sample))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[neighbour_id])),
            rel=1e-12,
        )


def test_near_duplicate_groups_match_brute_force(spark, sample, sample_texts):
    assert collect_tuples(
        queries.near_duplicate_groups(spark, sample)
    ) == brute_force.find_similarity_groups(sample_texts, 4, 85)


def test_repeated_bytes_match_brute_force(spark, sample, sample_texts):
    all_spans = brute_force.repeated_spans(sample_texts, 100)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        spans = all_spans.get(doc_id, [])
        n_bytes = len((text or "").encode())
        deduped = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert collect_tuples(queries.repeated_bytes(spark, sample)) == expected
