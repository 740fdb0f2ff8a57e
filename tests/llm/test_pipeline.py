"""End-to-end pipeline tests on a corpus that exercises all five stages."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from editwake.llm.corpus import read_corpus
from editwake.workspace import save
from tests.llm.support import DOCUMENT_ARROW_SCHEMA, documents, has_its_extras, prose

FOOTER = prose(0, 15)


def write_corpus(data_dir, texts: list[str | None], toxic_ids: set[int]) -> str:
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": [None, "a", "b"][n % 3],
            "n_chars": len(text or ""),
        }
        for n, text in enumerate(texts)
    ]
    schema = DOCUMENT_ARROW_SCHEMA.append(pa.field("n_chars", pa.int64())).append(
        pa.field("row", pa.int64())
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    labels = [{"doc_id": n, "toxic": int(n in toxic_ids)} for n in range(len(texts))]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = set(range(1, 120, 4))
    long_text = prose(500, 5_000)
    # Made-up nonsense words stand in for toxic terms.
    texts = [
        f"{prose(n + 1, 60)} {'zork grue' * (n in toxic_ids)}\n{FOOTER}"
        for n in range(120)
    ]
    data_dir = write_corpus(
        tmp_path,
        [*texts, long_text, long_text, f"{long_text} more", None, ""],
        toxic_ids,
    )
    docs_df = read_corpus(spark, data_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_corpus(spark, data_dir).dtypes
        docs_df = save(stage(spark, docs_df, data_dir), "stage").rows
        results.append(docs_df.collect())
    non_toxic, line_deduped, near_deduped, mixed, packed = (
        [row.doc_id for row in rows] for rows in results
    )
    assert set(non_toxic) == set(range(125)) - toxic_ids
    assert set(line_deduped) == set(non_toxic) - {121}
    assert [row.doc_id for row in results[1] if FOOTER in (row.text or "")] == [0]
    assert all(row.n_chars == len(row.text or "") for row in results[1])
    assert set(near_deduped) == set(line_deduped) - {122, 124}
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    assert sorted(row.doc_id for row in results[4] if row.start == 0) == sorted(mixed)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 2, 3, 4, 5, 5]),
        ("line_dedup", [None, 1, 2, 3, 5, 5, 6]),
        ("simhash_near_dedup", [None, 1, 3, 5, 6]),
        ("source_mixing", [None, 1, 2, 3, 4, 5, 5, 6]),
        ("packing", [None, 1, 2, 3, 4, 5, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    # Made-up nonsense words stand in for toxic terms.
    training_texts = [
        f"{prose(n, 60)} {'zork grue' * (n % 4 == 1)}" for n in range(120)
    ]
    data_dir = write_corpus(tmp_path, training_texts, set(range(1, 120, 4)))
    long_text = prose(500, 50_000)
    duplicate_row = (5, prose(501, 80))
    rows = [
        (None, prose(502, 80)),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        duplicate_row,
        duplicate_row,
    ]
    conflicting_columns = (
        "document removed spans leads score size ticket draw rate copies".split()
    )
    docs_df = documents(spark, [*rows, (6, f"{prose(503, 60)} zork grue")]).withColumns(
        {"n_chars": lit(None).cast("long")}
        | dict.fromkeys(conflicting_columns, lit("own"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    if name == "packing":
        actual = result_df.filter("start = 0").collect()
    else:
        actual = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes and all(map(has_its_extras, actual))
        assert {row[column] for row in actual for column in conflicting_columns} == {
            "own"
        }
    assert Counter(row.doc_id for row in actual) == Counter(kept)


def test_toxicity_filter_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    docs_df = documents(spark, [(1, prose(1, 60)), (2, None)])
    assert (
        corpus_pipeline.drop_toxic(
            spark, docs_df, write_corpus(tmp_path, [], set())
        ).count()
        == 2
    )


@pytest.mark.parametrize("texts", [[], ["one short text"]], ids=["empty", "single"])
def test_pipeline_runs_on_minimal_corpora(spark, tmp_path, texts):
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts * 3, set())
    ).collect()
    assert [(piece.doc_id, piece.length) for piece in pieces] == [(0, 4)] * len(texts)
