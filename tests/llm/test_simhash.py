"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from editwake.llm.gray_index import GrayIndex, gray_ranks
from editwake.llm.queries import simhash_groups
from editwake.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.support import documents, has_its_extras, prose, run_sql
from tests.support.session import force_large_table_paths

INT64_MAX = 2**63 - 1


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {}
    for start in sorted(fingerprints):
        stack = [start] * (labels.setdefault(start, start) == start)
        while stack:
            value, unvisited = fingerprints[stack.pop()], fingerprints.keys() - labels
            neighbours = [
                n
                for n in unvisited
                if (fingerprints[n] ^ value).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(neighbours, start)
            stack += neighbours
    return labels


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_neighbours_in_gray_order_differ_in_one_bit():
    ordered = np.argsort(gray_ranks(np.arange(256, dtype=np.uint64)))
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 2, 5])
@pytest.mark.parametrize(
    "prints", [[], [7], make_clustered_fingerprints(1_500), list(range(1_024))], ids=len
)
def test_index_finds_each_pair_within_hamming_distance_once(prints, distance):
    index = GrayIndex(np.array(prints, np.uint64))
    actual = sorted(
        pair for batch in index.close_pairs(distance) for pair in zip(*batch)
    )
    within_distance = (
        np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints) <= distance
    )
    assert actual == list(zip(*np.nonzero(np.triu(within_distance, 1))))


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = dict(enumerate(make_clustered_fingerprints(400)))
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(zip(signed)), "fingerprint long")
    labels = dict(
        fingerprint_components(df, max_distance=2, cell_size=15).rows.collect()
    )
    min_id_by_label = {}
    actual = {
        n: min_id_by_label.setdefault(labels.get(value, value), n)
        for n, value in enumerate(signed)
    }
    assert actual == reference_components(fingerprints, 2)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    rows = [(5, None), (4, " \n"), (None, ""), (7, long_text), (6, f"{long_text} more")]
    rows += [
        (8, "Éa B"),
        (9, "éa b"),
        (10, "Éa\tb"),
        *[(INT64_MAX, "twice")] * 2,
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    with force_large_table_paths(spark):
        groups = near_duplicate_groups(docs_df).collect()
        deduped = drop_near_duplicates(docs_df).collect()
    group_ids = [4, 4, 4, 6, 6, 8, 9, 8, INT64_MAX, INT64_MAX, None]
    expected = [
        (n, reference_simhash(text), group_id)
        for (n, text), group_id in zip(rows, group_ids)
    ]
    assert Counter(
        (n, value % 2**64, group_id) for n, value, group_id in groups
    ) == Counter(expected)
    assert sorted(row.doc_id or 0 for row in deduped) == [0, 4, 6, 8, 9, INT64_MAX]
    assert all(map(has_its_extras, deduped))


def test_sample_matches_brute_force(spark, sample_dir):
    texts = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    expected = [
        (n, f"{fingerprints[n]:016x}", label)
        for n, label in reference_components(fingerprints, 2).items()
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == sorted(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
