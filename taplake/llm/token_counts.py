"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so an insert is a positive delta, a delete is a negative delta, and an update is
one of each. The cost of a batch depends on its own rows; the corpus is never recounted.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm.tables import deduplicate_by_key
from taplake.llm.texts import Columns, Texts, map_batches
from taplake.llm.tokenizing import Encoder
from taplake.operators.sizes import coalesce_small_splits
from taplake.storage.paths import StoragePath

GROUP_KEYS = ("source", "lang", "tokenizer")

_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizer_paths: Mapping[str, str]) -> DataFrame:
    """Return `source`, `lang` and `n_tokens` for each document and tokenizer version (a key of `tokenizer_paths`).

    Null and empty texts have zero tokens, and a null source or language stays null. Rows with a
    null id are dropped, and the rest are deduplicated by id.
    """
    encoders = {version: Encoder(path) for version, path in tokenizer_paths.items()}

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        return {
            **{
                name: pa.concat_arrays([batch[name]] * len(encoders))
                for name in ("doc_id", "source", "lang")
            },
            "tokenizer": np.repeat(list(encoders), len(batch)),
            "n_tokens": np.concatenate(
                [encoder.count(texts) for encoder in encoders.values()]
            ),
        }

    deduped_docs = coalesce_small_splits(
        deduplicate_by_key(docs.select("doc_id", "source", "lang", "text"))
    )
    return map_batches(
        deduped_docs, count_batch_tokens, _COUNTS_SCHEMA, "text", slice_bytes=6 * 2**20
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the token counts of inserted documents."""
    return _to_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language has changed."""
    return deletion_deltas(before).union(inserted(after))


@dataclass(frozen=True)
class TokenTotals:
    """Token totals stored in a directory and updated by batches of deltas. Supports one writer at a time.

    Each commit writes a new snapshot directory, then records it in a commit marker. A batch that
    fails before the marker is written has no effect. Commits are idempotent by batch id.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return list(self._commits())

    def read(self, after_batch: str | None = None) -> DataFrame:
        """Read `n_documents` and `n_tokens` per group, from the latest snapshot or as of `after_batch`.

        Null keys form their own groups. Groups with no remaining documents are omitted.
        """
        commits = self._commits()
        return self._scan(
            [commits[after_batch]]
            if after_batch is not None
            else list(commits.values())[-1:]
        )

    def rollup(self) -> DataFrame:
        """Aggregate each tokenizer's totals by source and language, by each alone, and overall, labelled by `level`."""
        source, lang, tokenizer = map(F.col, GROUP_KEYS)
        grouping_sets = [
            [source, lang, tokenizer],
            [source, tokenizer],
            [lang, tokenizer],
            [tokenizer],
        ]
        levels = F.lit(["source_lang", "source", "lang", "total"])
        level = F.get(levels, F.grouping("source") * 2 + F.grouping("lang"))
        return (
            self.read()
            .groupingSets(grouping_sets, *GROUP_KEYS)
            .agg(level.alias("level"), *_sum_aggregates())
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas and return True, or return False if `batch_id` is already committed.

        Deltas are not deduplicated. Raises ValueError if the batch removes more documents or tokens than exist.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        snapshot_name = f"totals-{uuid.uuid4().hex}"
        totals = (
            self._scan(list(commits.values())[-1:])
            .unionByName(deltas)
            .groupBy(*GROUP_KEYS)
            .agg(*_sum_aggregates())
        )
        totals.filter("n_documents != 0 OR n_tokens != 0").write.parquet(
            f"{self.folder}/{snapshot_name}"
        )
        if (
            not self._scan([snapshot_name])
            .filter("n_documents <= 0 OR n_tokens < 0")
            .isEmpty()
        ):
            StoragePath(self.spark, f"{self.folder}/{snapshot_name}").remove()
            raise ValueError(
                f"Batch {batch_id} removes documents or tokens that were never added."
            )
        self._marker(len(commits)).write_text(json.dumps([batch_id, snapshot_name]))
        return True

    def _marker(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/commits/{version}")

    def _commits(self) -> dict[str, str]:
        """Map each committed batch id to its snapshot directory. An empty marker is treated as uncommitted."""
        return dict(
            map(
                json.loads,
                takewhile(
                    bool, (self._marker(version).read_text() for version in count())
                ),
            )
        )

    def _scan(self, snapshot_names: list[str]) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            *(f"{self.folder}/{name}" for name in snapshot_names)
        )


def _to_deltas(counts: DataFrame, sign: int) -> DataFrame:
    n_tokens = F.coalesce("n_tokens", F.lit(0)).cast("long")
    return counts.select(
        *GROUP_KEYS,
        F.lit(sign).cast("long").alias("n_documents"),
        (n_tokens * sign).alias("n_tokens"),
    )


def _sum_aggregates() -> list[Column]:
    return [
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    ]
