"""Tokenization helpers. Token ids are stored as little-endian uint32 values in a binary column."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# Pre-tokenization regex that byte-level BPE uses to split text into words before merging.
_WORD_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(ids) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def build_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray | list[int]]:
    """Build an encode function. Plain byte-level BPE uses tiktoken, which is three times as fast."""
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_bpe(config):
        return _build_generic_encoder(tokenizer_json)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {
        token.translate(alphabet).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    encoding = tiktoken.Encoding(
        "byte_bpe",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode(text: str) -> np.ndarray | list[int]:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
            return _build_generic_encoder(tokenizer_json)(text)

    return encode


def _build_generic_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with no extra options and with merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extra_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        extra_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 up back to bytes. Visible bytes represent themselves."""
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    )
    return dict(enumerate(escaped_bytes, start=256))
