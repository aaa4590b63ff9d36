"""Test every operator against nulls, duplicates, extreme text lengths, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from taplake.llm.decontamination import drop_contaminated, find_contamination
from taplake.llm.licenses import scan_licenses
from taplake.llm.near_duplicates import drop_near_duplicates, similarity_groups
from taplake.llm.packing import pack_chunks
from taplake.llm.quality import fit_quality, score_quality
from taplake.llm.queries import TRAINING_TOKENIZER, training_pieces
from taplake.llm.repeats import remove_repeats
from taplake.llm.sharding import write_shards
from taplake.llm.token_counts import count_tokens
from taplake.llm.tokenizing import tokenizer_file
from taplake.llm.toxicity import drop_toxic, fit_toxicity
from taplake.storage.workspace import materialize, new_folder
from tests.support import make_df, collect_tuples

LONG_TEXT = " ".join(f"w{i}" for i in range(150_000))
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "twice"),
    (4, "twice"),
    (5, "a"),
    (5, "b"),
    (None, "no id"),
    (6, LONG_TEXT),
]
TEXTS = {1: None, 2: "", 3: " \n", 4: "twice", 5: "b", 6: LONG_TEXT}
CONFLICTING_COLUMNS = "row lot score label spans words start count slot key length offset kept component_id n_words a.b".split()


def make_labels(docs):
    return docs.select("doc_id", F.when(F.col("doc_id") > 2, 0).alias("label"))


def make_benchmark(docs):
    return make_df(
        docs.sparkSession,
        "item_id long, text string, window int",
        [(1, "not there", 0), (None, None, None)],
    )


# Operators that return a result row for each document.
MEASURES = {
    "packing": lambda docs: pack_chunks(training_pieces(docs)).filter("piece = 0"),
    "toxicity": lambda docs: fit_toxicity(docs, make_labels(docs))
    .score(docs)
    .filter("score BETWEEN 0 AND 0.5"),
    "quality": lambda docs: score_quality(
        docs, fit_quality(docs, make_labels(docs))
    ).filter("score BETWEEN 0 AND 0.5"),
    "tokens": lambda docs: count_tokens(
        docs, {"v1": tokenizer_file(TRAINING_TOKENIZER)}
    ),
    "licenses": scan_licenses,
    "contamination": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "groups": lambda docs: similarity_groups(docs).filter("component_id = doc_id"),
}

# Operators that return documents with the input schema.
FILTERS = {
    "toxic": lambda docs: drop_toxic(docs, fit_toxicity(docs, make_labels(docs))),
    "duplicates": drop_near_duplicates,
    "repeats": remove_repeats,
    "contaminated": lambda docs: drop_contaminated(docs, make_benchmark(docs)),
    "shards": lambda docs: write_shards(
        docs, new_folder(docs.sparkSession, "shards"), 100
    ).drop("shard_id"),
}

OPERATORS = MEASURES | FILTERS


@pytest.fixture(scope="module")
def odd(spark):
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        ROWS,
    )
    return materialize(
        docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


@pytest.fixture(scope="module")
def results(request, odd):
    """Yield a (columns, rows) future per selected case. Cases run concurrently because planning dominates small jobs."""

    def run_operator(name, is_empty):
        result_df = OPERATORS[name](materialize(odd.limit(0)) if is_empty else odd)
        return result_df.columns, collect_tuples(result_df)

    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, is_empty): pool.submit(run_operator, name, is_empty)
            for name in names
            for is_empty in (False, True)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", MEASURES)
def test_returns_one_row_per_doc_id(results, name):
    _, rows = results[name, False].result()
    assert [row[0] for row in rows] == list(TEXTS)


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_clean_documents_and_all_columns(results, odd, name):
    expected = [
        (doc_id, text, None, None, None, *CONFLICTING_COLUMNS)
        for doc_id, text in TEXTS.items()
    ]
    assert results[name, False].result() == (odd.columns, expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    columns, _ = results[name, False].result()
    assert results[name, True].result() == (columns, [])
