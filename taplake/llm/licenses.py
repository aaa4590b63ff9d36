"""Detect licence notices with a positional index of rare words, using only built-in Spark SQL functions.

The first scan computes the document frequency of each template word. Each template is indexed by
its mandatory words with the highest inverse document frequency (IDF), along with their positions.
The second scan looks up each document's words in that index. Where all postings of a template agree
on a start position, the mandatory phrases are verified and the rest of the template is scored.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm.tables import document_texts
from taplake.llm.words import split_words, explode_words, split_words_column

_MAX_POSTINGS = 3


@dataclass(frozen=True)
class Template:
    """A licence notice template. Phrases in braces are mandatory; other words only raise the score."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into (word, is_mandatory) pairs."""
        segments = re.split("[{}]", self.wording)
        words = [
            (word, index % 2 == 1)
            for index, segment in enumerate(segments)
            for word in split_words(segment)
        ]
        if not any(is_mandatory for _, is_mandatory in words):
            raise ValueError(f"The template {self.wording!r} needs a phrase in braces.")
        return words


# Phrases that identify a licence family regardless of context.
FAMILY_PHRASES = (
    Template("cc-by", "{CC BY}"),
    Template("gpl", "{General Public License}"),
    Template("reserved", "{All rights reserved}"),
)

# Standard notices for common licences.
NOTICES = (
    Template("agpl", "under the terms of the GNU {Affero General Public License}"),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification",
    ),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    Template("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    Template("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    Template("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    Template("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template("gpl-2.0", "licensed under the GNU {General Public License}, {version 2}"),
    Template(
        "gpl-2.0",
        "{General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    Template("gpl-3.0", "licensed under the GNU {General Public License}, {version 3}"),
    Template(
        "gpl-3.0",
        "{General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose}",
    ),
    Template("lgpl", "under the terms of the GNU {Lesser General Public License}"),
    Template("mit", "Released under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any {person obtaining a copy}",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = FAMILY_PHRASES + NOTICES
) -> DataFrame:
    """Return each document's `n_words` and its licence `notices`, ordered by position.

    Each notice has a `start` (zero-based position of the first mandatory word), a `template` index,
    that template's `label`, and a `score`: the IDF-weighted fraction of template words found at their
    expected positions. Every passage matching all mandatory phrases is found regardless of word
    frequencies, and overlapping matches are all reported. Null and empty texts have no words or
    notices. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    spark = docs.sparkSession
    texts = document_texts(docs)
    template_words = [template.words() for template in templates]
    idf = _compute_idf(
        texts, sorted({word for words in template_words for word, _ in words})
    )
    postings, template_specs = [], []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        mandatory_offsets = [
            offset for offset, (_, is_mandatory) in enumerate(words) if is_mandatory
        ]
        n_postings = min(_MAX_POSTINGS, math.ceil(len(mandatory_offsets) / 2))
        for offset in sorted(
            mandatory_offsets, key=lambda offset: -idf[words[offset][0]]
        )[:n_postings]:
            postings.append(
                dict(
                    word=words[offset][0],
                    template=template_id,
                    offset=offset,
                    length=len(words),
                )
            )
        terms = [
            dict(word=word, mandatory=is_mandatory, idf=idf[word])
            for word, is_mandatory in words
        ]
        template_specs.append(
            dict(
                template=template_id,
                label=template.label,
                indexed=n_postings,
                lead=mandatory_offsets[0],
                terms=terms,
            )
        )

    index = _broadcast_literal_table(
        spark, postings, "word string, template int, offset int, length int"
    )
    term_type = "struct<word string, mandatory boolean, idf double>"
    template_specs = _broadcast_literal_table(
        spark,
        template_specs,
        f"template int, label string, indexed int, lead int, terms array<{term_type}>",
    )
    return _verify_candidates(
        _find_candidates(texts, index).join(template_specs, "template", "left")
    )


def _compute_idf(texts: DataFrame, vocabulary: list[str]) -> Mapping[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    # The empty string is never a word, so it serves as a sentinel for counting all documents.
    doc_terms = F.array_append(
        F.array_intersect(
            split_words_column("text"), F.lit(vocabulary).cast("array<string>")
        ),
        "",
    )
    doc_counts = dict(
        texts.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def _broadcast_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Build a broadcast table whose size depends only on the templates. Reading a literal avoids a Python task."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _find_candidates(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `passage` and matching posting count (`votes`) per document, template and start position.

    Every document has at least one row.
    """
    start = F.col("position") - F.col("offset")
    left_padding = F.greatest(-start, F.lit(0))
    passage_words = F.slice(
        "words", start + left_padding + 1, F.col("length") - left_padding
    )
    return (
        explode_words(texts)
        .join(index, "word", "left")
        .filter(F.col("template").isNotNull() | (F.col("position") == 0))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "template",
            start.alias("start"),
            F.concat(F.array_repeat(F.lit(""), left_padding), passage_words).alias(
                "passage"
            ),
        )
        .repartition("doc_id")
        .groupBy("doc_id", "n_words", "template", "start", "passage")
        .agg(F.count("*").alias("votes"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    missing_terms = F.array_compact(
        F.zip_with(
            "terms", "passage", lambda t, word: F.when(~t["word"].eqNullSafe(word), t)
        )
    )
    missing_weight, total_weight = (
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["idf"])
        for terms in (missing_terms, "terms")
    )
    is_match = (F.col("votes") == F.col("indexed")) & ~F.exists(
        missing_terms, lambda term: term["mandatory"]
    )
    notice = F.struct(
        (F.col("start") + F.col("lead")).cast("long").alias("start"),
        "template",
        "label",
        (1 - missing_weight / total_weight).alias("score"),
    )
    notices = F.sort_array(F.collect_list(F.when(is_match, notice)))
    return candidates.groupBy("doc_id", "n_words").agg(notices.alias("notices"))
