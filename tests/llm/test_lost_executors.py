"""Tests that multi-stage operators return the same results after executor loss."""

import pytest

from editwake.llm.lines import remove_repeated_lines
from editwake.llm.packing import pack_documents
from editwake.llm.queries import TOKENIZER
from editwake.llm.simhash import near_duplicate_groups
from editwake.llm.substrings import remove_repeated_substrings
from editwake.llm.tokens import tokenizer_path
from tests.llm.support import documents

TEXTS = [
    "one two\nthree four\nfive",
    "one two\nthree four\nfive",
    "six\none two\nthree four",
]


@pytest.mark.parametrize(
    ("operator", "name", "expected"),
    [
        (
            lambda docs: remove_repeated_lines(docs, min_lines=2),
            "text",
            [TEXTS[0], "", "six"],
        ),
        (
            lambda docs: remove_repeated_substrings(docs, 10),
            "kept",
            [b"", b"", b"six\n"],
        ),
        (near_duplicate_groups, "component_id", [0, 0, 2]),
        (
            lambda docs: pack_documents(docs, tokenizer_path(TOKENIZER)),
            "length",
            [8, 8, 8],
        ),
    ],
    ids=["lines", "substrings", "simhash", "packing"],
)
def test_recovers_from_shuffle_file_loss_after_every_write(
    spark, losses, operator, name, expected
):
    result = operator(documents(spark, enumerate(TEXTS))).orderBy("doc_id")
    assert [row[name] for row in result.collect()] == expected and losses
