"""Tests for substring deduplication against a brute-force count of every sliding window."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editwake.llm import bwt
from editwake.llm.anchors import AnchorHasher
from editwake.llm.queries import repeated_substrings
from editwake.llm.substrings import remove_repeated_substrings
from tests.llm.support import documents, has_its_extras, prose, run_sql
from tests.support.session import force_large_table_paths

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 97, 255]), min_size=1, max_size=120
).map(bytes)


def brute_force_dedupe_substrings(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(b[i : i + min_length]) for i in range(len(b) - min_length + 1)]
        for b in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for content, doc_hashes in zip(encoded, window_hashes):
        duplicate_mask = np.zeros(len(content), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining))
    return results


@settings(max_examples=200, deadline=None)
@given(small_alphabet_bytes, st.integers(1, 30))
def test_lcp_array_is_exact_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffixes = bwt.sort_suffixes(data, limit)
    rotations = [(text * (limit + 1))[start : start + limit] for start in suffixes]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *rotations], rotations)
    ]
    assert rotations == sorted(rotations)
    assert bwt.compute_lcp_array(data[suffixes - 1], limit).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(small_alphabet_bytes.filter(lambda text: len(text) >= 6), st.integers(1, 6))
def test_duplicate_windows_share_a_repeated_anchor(text, anchor_bytes):
    anchor_by_window = {}
    anchor_counts = Counter()
    window_counts = Counter()
    for start, end, anchor, count in (
        AnchorHasher(6, anchor_bytes).stretches(text).tolist()
    ):
        anchor_counts[anchor] += count
        for i in range(start, end):
            window_counts[text[i : i + 6]] += 1
            assert anchor_by_window.setdefault(text[i : i + 6], anchor) == anchor
    assert window_counts.total() == len(text) - 5
    assert all(
        anchor_counts[anchor_by_window[window]] > 1
        for window in window_counts
        if window_counts[window] > 1
    )


@pytest.mark.parametrize("home_bytes", [1_000_000, 600], ids=["roomy", "crowded"])
def test_edge_case_rows_match_brute_force(spark, home_bytes):
    shared_text = prose(0, 30)
    alphabet = "0123456789abcdefghijABCDEFGHIJ!?$%&/()=+"
    rows = [
        (n, f"{prose(n, n % 9)} {shared_text[n % 7 :]} {prose(-n - 99, 5)}")
        for n in range(1, 60)
    ]
    rows += [
        (100, None),
        (101, ""),
        (None, f"no id {shared_text}"),
        (102, "é" * 19),
        (103, "ü" * 21),
    ]
    rows += [(104, prose(104, 20))] * 2 + [
        (104, "the same id with another text, long enough")
    ]
    rows += [
        (105, f"<{alphabet}>"),
        (106, f"[{alphabet}]"),
        (107, f"~{alphabet[:39]}~"),
    ]
    rows += [
        (108, alphabet[::-1]),
        (109, alphabet[::-1][:20]),
        (110, alphabet[::-1][20:]),
    ]
    rows += [(111, f"{prose(111, 12_000)}{prose(112, 20) * 2}"), (113, "ab" * 3_000)]
    with force_large_table_paths(spark):
        actual = remove_repeated_substrings(
            documents(spark, rows), 40, home_bytes
        ).collect()
    expected = dict(
        zip(rows, brute_force_dedupe_substrings([text for _, text in rows], 40))
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert (list(map(tuple, row.spans)), row.kept) == expected[
            row[:2]
        ] and has_its_extras(row)


def test_sample_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *run_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    sizes = [len(text.encode()) for text in texts]
    assert sorted(repeated_substrings(spark, sample_dir).collect()) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, (spans, remaining) in zip(
            doc_ids, sizes, brute_force_dedupe_substrings(texts, 400)
        )
    ]


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
