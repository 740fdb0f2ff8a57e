"""Tests for line-level deduplication, validated against a brute-force reference."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from editwake.llm import line_suffixes
from editwake.llm.lines import remove_repeated_lines
from editwake.llm.queries import repeated_lines
from editwake.workspace import ScratchSpace
from tests.llm.support import documents, has_its_extras, prose, run_sql, uses_python_udf
from tests.support.session import force_large_table_paths


def brute_force_dedupe_lines(
    texts: list[str], min_lines: int, min_chars: int
) -> list[str]:
    """Remove repeated runs of lines by inserting every run into a trie; an existing node marks a repeat."""
    trie, results = {}, []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for pos, first in enumerate(nonblank_indices):
            node, char_count = trie, 0
            for line_count, last in enumerate(nonblank_indices[pos:], start=1):
                char_count += len(lines[last])
                if lines[last] in node and (
                    line_count >= min_lines or char_count >= min_chars
                ):
                    removed_indices.update(range(first, last + 1))
                node = node.setdefault(lines[last], {})
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def random_texts(count: int, choices: list[str]) -> list[str]:
    rng = random.Random(count)
    return ["\n".join(rng.choices(choices, k=rng.randint(1, 12))) for _ in range(count)]


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    texts = [text.split("\n") for text in random_texts(30, ["a", "a", "a", "b"])]
    texts += [list("a" * 150), list("a" * 75 + "b" + "a" * 64), list("ab" * 40 + "b")]
    rows = [
        (doc, 0, pos, line)
        for doc, text in enumerate(texts)
        for pos, line in enumerate(text)
    ]
    lines_df = spark.createDataFrame(
        rows, "doc long, version long, line int, digest string"
    )
    with ScratchSpace() as scratch:
        repeated = line_suffixes.find_repeated_lines(lines_df, scratch)
        suffixes = line_suffixes.rank_suffixes(repeated, scratch)
        entries = (
            line_suffixes.build_suffix_array(suffixes, [], scratch)
            .orderBy("slot")
            .collect()
        )
    actual = ["".join(texts[entry.first.doc][entry.first.line :]) for entry in entries]
    expected = sorted(
        actual, key=lambda suffix: [line != actual[0][0] for line in suffix]
    )
    assert actual == expected and set(actual) == {
        "".join(texts[doc][pos:]) for doc, _, pos, _ in rows
    }
    adjacent_pairs = zip(["", *actual], actual)
    assert [entry.lcp for entry in entries] == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(4, 9), (1, 50)])
def test_matches_brute_force_on_highly_repetitive_texts(spark, min_lines, min_chars):
    texts = random_texts(
        80, ["a", "a", "a", "b", "ccccc", "a line of some length", "", " "]
    )
    texts += [f"{text}\nonly in {n}\n{text}" for n, text in enumerate(texts[:10])]
    with force_large_table_paths(spark):
        result = remove_repeated_lines(
            documents(spark, enumerate(texts)), min_lines, min_chars
        )
        actual = [row.text for row in result.orderBy("doc_id").collect()]
    assert actual == brute_force_dedupe_lines(texts, min_lines, min_chars)


def test_keeps_only_first_occurrence_of_short_runs(spark):
    footer = "A footer of thirty characters."
    texts = [
        *(f"own {n}\n{footer}" for n in range(300)),
        "a\nb\nfirst\nc",
        "c\nsecond\na\nb",
    ]
    result = remove_repeated_lines(documents(spark, enumerate(texts))).orderBy("doc_id")
    expected = [texts[0], *(f"own {n}" for n in range(1, 300)), texts[300], "second"]
    assert [row.text for row in result.collect()] == expected


def test_removes_blank_lines_only_inside_repeated_runs(spark):
    texts = ["a\nb\nc", "x\na\n\nb\ny", "v\nc\n\nb\na\nw"]
    result = (
        remove_repeated_lines(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [texts[0], "x\ny", "v\n\nw"]
    assert [row.removed for row in result] == [[], [(1, 4)], [(1, 2), (3, 5)]]


def test_handles_edge_case_rows(spark):
    line, other_line = prose(1, 20), prose(2, 20)
    long_text = "\n".join(f"row {n}\n{line}" for n in range(20_000))
    rows = [
        (None, f"{line}\nown"),
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (4, line),
        (5, long_text),
    ]
    rows += [(6, f"{other_line}\nx"), (6, f"{other_line}\ny")]
    docs = documents(spark, rows).withColumn("removed", lit("own"))
    result = remove_repeated_lines(docs).collect()
    same_id_lengths = sorted(len(row.text) for row in result if row.doc_id == 6)
    assert same_id_lengths == [1, len(other_line) + 2] and all(
        map(has_its_extras, result)
    )
    assert Counter(
        (r.doc_id, r.text, len(r.removed)) for r in result if r.doc_id != 6
    ) == {
        (None, "own", 1): 1,
        (1, None, 0): 1,
        (2, "", 0): 1,
        (3, line, 0): 2,
        (4, "", 1): 1,
        (5, "\n".join(f"row {n}" for n in range(20_000)), 20_000): 1,
    }


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        text
        for (text,) in run_sql(sample_dir, "SELECT text FROM documents ORDER BY doc_id")
    ]
    result = repeated_lines(spark, sample_dir)
    actual = [row.text for row in result.orderBy("doc_id").collect()]
    assert actual == brute_force_dedupe_lines(texts, 1, 0)
    lines, deduplicated = (
        [line for text in corpus for line in text.splitlines()]
        for corpus in (texts, actual)
    )
    assert deduplicated == list(dict.fromkeys(lines))
    assert not uses_python_udf(result)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
