"""Tests for licence detection on phrasings not seen during training."""

from itertools import permutations
from textwrap import fill

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from editwake.llm.corpus import bottom_k_sample
from editwake.llm.licence_notices import LICENCE_NAMES, NOTICES, get_family_templates
from editwake.llm.licences import train_licence_model
from editwake.llm.queries import licence_scan
from tests.llm.support import documents, has_its_extras, prose, run_sql, uses_python_udf

# These sentences are synthetic test data and do not grant or reserve any rights.
LICENCE_BY_TEXT = {
    "The code is available under the MIT license; see the file beside it.": "mit",
    "THIS PACKAGE USES THE APACHE LICENSE 2.0": "apache",
    "Shared under the GNU General Public License as published in 2007.": "gpl",
    "The library falls under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "Our server is under the GNU Affero General Public License v3.": "agpl",
    "Photo: CC BY-NC-SA 2.0": "cc-by-nc",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "Data: CC BY 4.0": "cc-by",
    "Governed by a BSD-style license that is kept elsewhere.": "bsd",
    "© 2020 Nobody. All rights reserved.": "proprietary",
    "Licensed under the Frobnitz Community License.": "unknown",
    "They studied at MIT and later lost a driving license.": "unknown",
    "Er kommt mit dem Zug, and all the seats are reserved.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = (
        f"The {prose(n, 5)} of this {prose(-n, 4)} is in and by a" for n in range(100)
    )
    return train_licence_model(documents(spark, enumerate(texts)))


def test_classifies_unseen_phrasings_standalone_and_in_long_documents(spark, model):
    texts = [
        *LICENCE_BY_TEXT,
        *(f"{prose(1, 3_000)}. {text} {prose(2, 3_000)}" for text in LICENCE_BY_TEXT),
    ]
    result = sorted(model.scan(documents(spark, enumerate(texts))).collect())
    assert [row.licence for row in result] == [*LICENCE_BY_TEXT.values()] * 2


def test_notices_match_across_line_wraps_but_not_blank_lines(spark, model):
    # These headers are synthetic test data and do not grant or reserve any rights.
    mit, bsd = NOTICES["mit"][0], NOTICES["bsd"][0]
    expected = {
        f"{prose(1, 50)}\n\n{prose(2, 50)}\n{fill(mit, 80)}": ["mit"],
        fill(bsd, 72): ["bsd"],
        fill(bsd, 20, initial_indent=" * ", subsequent_indent=" * "): ["bsd"],
        f"All rights reserved.\n{fill(bsd, 72)}\n{fill(mit, 72)}": [
            "bsd",
            "mit",
            "proprietary",
        ],
        fill(f"{bsd} {mit.replace('person', 'reader')}", 50): ["bsd", "mit"],
        "Shared under the GNU Lesser\nGeneral Public License.": ["lgpl"],
        "Under the Creative Commons Attribution-\nShareAlike License.": ["cc-by-sa"],
        f"All rights reserved. {fill(mit, 80)}": ["mit", "proprietary"],
        fill(mit, 72).replace("\n", "\n \n"): [],
    }
    result = sorted(model.scan(documents(spark, enumerate(expected))).collect())
    assert [row.licences for row in result] == [*expected.values()]
    assert [(notice.paragraph, notice.likeness) for notice in result[0].notices] == [
        (3, 1)
    ]


def test_detects_exactly_the_licence_families_named_in_a_line(spark, model):
    # These sentences are synthetic test data and do not grant or reserve any rights.
    expected = {
        "Shared under "
        + " or ".join(get_family_templates(family)[0] for family in families): sorted(
            families
        )
        for families in [
            *permutations(LICENCE_NAMES, 1),
            *permutations(LICENCE_NAMES, 2),
            LICENCE_NAMES,
        ]
    }
    expected |= {
        text: sorted({family} - {"unknown"}) for text, family in LICENCE_BY_TEXT.items()
    }
    result = model.scan(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.licences for row in result} == expected


def test_handles_edge_case_rows(spark, model):
    dual_notice_text = (
        "All rights reserved.\n"
        + "plain words\n" * 20_000
        + "Released under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, dual_notice_text),
        (None, dual_notice_text),
    ]
    result = model.scan(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.licences for row in result] == [["mit", "proprietary"]] * 2 + [[]] * 3
    assert [notice.paragraph for notice in result[0].notices] == [0, 20_001]
    assert all(
        notice.confirmed and 0.5 < notice.probability <= 1
        for notice in result[0].notices
    )
    assert result[-1].licence == "unknown" and all(map(has_its_extras, result))


def test_detected_licences_match_phrase_search_on_sample_data(spark, sample_dir):
    phrases = {
        "apache": "apache license",
        "cc-by-nc": "cc by-nc",
        "gpl": "gnu general public license",
        "mit": "mit license",
        "proprietary": "all rights reserved",
    }
    result = licence_scan(spark, sample_dir)
    assert {row.doc_id: row.licences for row in result.collect()} == {
        doc_id: [family for family, phrase in phrases.items() if phrase in text]
        for doc_id, text in run_sql(
            sample_dir, "SELECT doc_id, lower(text) FROM documents"
        )
    }
    assert not uses_python_udf(result)


def test_bottom_k_sample_counts_duplicates_once(spark):
    sample_key = when(col("id") % 3 == 0, lit(-(2**63))).otherwise(xxhash64("id"))
    sample = bottom_k_sample(
        spark.range(3_000).select(sample_key.alias("lot")), among=3_000, most=20
    ).collect()
    assert len(sample) == len(set(sample)) == 20 and sample[0].lot == -(2**63)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert train_licence_model(docs).scan(docs).collect() == []
