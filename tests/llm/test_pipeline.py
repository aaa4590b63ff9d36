"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taplake.llm.packing import TOKEN_TYPE
from taplake.llm.queries import TRAINING_TOKENIZER
from taplake.storage.workspace import materialize
from tests.llm.brute_force import get_sequence_lengths, token_ids
from tests.support import make_df, collect_tuples

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

CLEAN, TOXIC = range(200), range(200, 260)
EXACT_COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKING, BLANK = range(300, 306)


@pytest.fixture
def corpus(spark, prose, tmp_path):
    """Write the synthetic dataset to `tmp_path` and return its texts by document ID."""
    rng, benchmark_text = random.Random(1), prose(15)
    texts = {doc_id: prose(120) for doc_id in CLEAN}
    # Nonsense words stand in for real insults.
    texts |= {
        doc_id: f"{prose(50)} {' '.join(rng.choices(['grawlix', 'snuffwit'], k=3))}"
        for doc_id in TOXIC
    }
    passage = texts[3][:450]
    texts |= {
        EXACT_COPY: texts[1],
        NEAR_COPY: f"{texts[2]} and more",
        QUOTING: f"{prose(80)}<{passage}>",
        EXCERPT: passage,
        LEAKING: f"{prose(40)} {benchmark_text.replace(' ', ', ')}",
        BLANK: None,
    }
    documents = [
        (doc_id, text, "en", None, text and len(text)) for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [*documents, documents[0], (None, "no id")],
        "labels": [
            (doc_id, None, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC[:50]]
        ],
        "benchmark": [(1, benchmark_text)],
    }
    for name, rows in tables.items():
        make_df(spark, CORPUS_SCHEMAS[name], rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return texts


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, corpus, tmp_path
):
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn(
        "score", F.lit("mine")
    )
    input_dtypes, remaining_ids = docs.dtypes, set(corpus)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [EXACT_COPY, NEAR_COPY], [EXCERPT], [LEAKING]]
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, str(tmp_path))
        ), remaining_ids - set(dropped_ids)
        assert docs.dtypes == input_dtypes and collect_tuples(
            docs, "doc_id", "score"
        ) == [(doc_id, "mine") for doc_id in sorted(remaining_ids)]
    assert docs.filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()


def test_sequences_contain_tokens_of_retained_documents(spark, corpus, tmp_path):
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    retained_texts = {doc_id: corpus[doc_id] for doc_id in [*CLEAN, BLANK]} | {
        QUOTING: corpus[QUOTING].replace(corpus[EXCERPT], "")
    }
    expected = {
        doc_id: [*ids, 1]
        for doc_id, ids in token_ids(retained_texts, TRAINING_TOKENIZER).items()
    }
    assert {
        chunk.doc_id: np.frombuffer(chunk.token_ids, TOKEN_TYPE).tolist()
        for chunk in chunks
    } == expected
    assert max(get_sequence_lengths(chunks)) <= 4096


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
