"""Tests for license notice detection on handwritten examples."""

import pytest

from taplake.llm.licenses import NOTICES, Template, scan_licenses


def collect_notices(documents_df, *templates) -> dict[int, list]:
    return {
        row.doc_id: row.notices
        for row in scan_licenses(documents_df, *templates).collect()
    }


def test_finds_all_notice_occurrences(documents):
    cases = {
        "ALL rights\n-- Reserved. all rights reserved": [
            (0, "reserved"),
            (3, "reserved"),
        ],
        "cc cc by by cc": [(1, "cc-by")],
        "CC-BY-SA": [(0, "cc-by"), (0, "cc-by-sa")],
        "See the GNU General Public License, version 3.": [(3, "gpl"), (3, "gpl-3.0")],
        "Apache License, Version 1.1": [],
        "license public general; rights all reserved; all of the rights reserved": [],
        "écc by, all rights reservedé, all rights": [],
        "MİT License": [],
    }
    notices_by_doc = collect_notices(documents(dict(enumerate(cases))))
    assert [
        [(notice.start, notice.label) for notice in notices_by_doc[doc_id]]
        for doc_id in sorted(notices_by_doc)
    ] == list(cases.values())


def test_each_template_fully_matches_its_own_wording(documents):
    notices_by_doc = collect_notices(
        documents({index: template.wording for index, template in enumerate(NOTICES)}),
        NOTICES,
    )
    assert all(
        (index, 1.0)
        in [(notice.template, notice.score) for notice in notices_by_doc[index]]
        for index in notices_by_doc
    )


def test_missing_rare_word_lowers_score_more_than_missing_common_word(documents):
    texts = {
        1: "the quirky open grant",
        2: "a quirky open grant",
        3: "the plain open grant",
        4: "open grant",
    }
    background_texts = dict.fromkeys(range(10, 60), "the open door")
    notices_by_doc = collect_notices(
        documents(texts | background_texts),
        [Template("made-up", "the quirky {open grant}")],
    )
    scores = [notices_by_doc[doc_id][0].score for doc_id in texts]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > 0
    assert not any(notices_by_doc[doc_id] for doc_id in background_texts)


def test_rejects_template_without_mandatory_phrase():
    with pytest.raises(ValueError, match="braces"):
        Template("vague", "some words").words()
