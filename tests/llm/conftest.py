"""Fixtures for small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tests.support import make_df


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a multi-partition documents DataFrame from {id: text}."""
    return lambda texts: make_df(spark, "doc_id long, text string", texts.items())


@pytest.fixture
def prose():
    """Return a function that generates a given number of random words, seeded for reproducibility."""
    rng = random.Random(7)
    syllables = "ka lo mi ren sto vu pé ßa dor nik".split()
    return lambda num_words: " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture
def small_batches(settings):
    """Use small Arrow batches so that groups span batch boundaries, as they do in a large corpus."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads a sample dataset table as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{sample}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows):
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}
