"""Pack documents into fixed-capacity training sequences."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from editwake.llm.pack_patterns import Slot, plan_slots
from editwake.llm.tasks import flat_map_rows
from editwake.llm.tokens import ID_BYTES, build_encoder, ids_to_bytes
from editwake.operators.joins import lookup_join
from editwake.operators.running import sum_before
from editwake.workspace import SizedFrame, save

_PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, start long, piece_length long, nth long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding_ratio: float = 0.005,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and assign their pieces to sequences.

    Each output row is one piece: `length` token `ids` taken from position `start` of document
    `doc_id` (`doc_tokens` long) and placed at `offset` in `sequence_id`. Documents are split every
    `capacity` tokens, and the pieces are packed shortest-pack-first. They are split further only
    if padding would otherwise exceed `max_padding_ratio`.

    Null or empty text produces only the EOS token. Rows are packed individually, so duplicates are
    kept and a null `doc_id` stays null. Other columns are ignored. Empty input produces no pieces.
    """
    pieces = save(
        _tokenize_and_split(docs, tokenizer_file, capacity, eos_id),
        "pieces",
        compression="zstd",
    ).rows
    counts = pieces.groupBy("piece_length", "task").count()
    preceding_count = F.sum("count").over(
        sum_before("count").window(["piece_length"], ["task"])
    )
    rank_offsets = save(
        counts.withColumn("earlier", zeroifnull(preceding_count)), "piece_ranks"
    )
    histogram = dict(rank_offsets.rows.groupBy("piece_length").sum("count").collect())
    slots = _build_slot_table(docs, plan_slots(histogram, capacity, max_padding_ratio))

    ranked = lookup_join(
        pieces,
        rank_offsets.bounding(rank_offsets.rows.drop("count")),
        ["piece_length", "task"],
    )
    index_in_slot = col("earlier") + col("nth") - col("first_rank")
    ids = col("ids").substr(col("skip") * ID_BYTES + 1, col("length") * ID_BYTES)
    return (
        lookup_join(ranked, slots, ["piece_length"], keyed_like=pieces)
        .filter(index_in_slot.between(0, col("count") - 1))
        .select(
            "doc_id",
            (col("start") + col("skip")).alias("start"),
            "length",
            ids.alias("ids"),
            "doc_tokens",
            (col("first_sequence") + index_in_slot).alias("sequence_id"),
            "offset",
        )
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    `nth` numbers pieces of equal length within a partition (`task`), so ranking needs no shuffle.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def make_splitter():
        encode = build_encoder(tokenizer_json)
        length_counts = Counter()

        def split_document(doc_id: int | None, text: str | None) -> Iterator[tuple]:
            ids = ids_to_bytes(encode(text or "")) + ids_to_bytes([eos_id])
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, capacity):
                length = min(capacity, num_tokens - start)
                piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                yield doc_id, num_tokens, start, length, length_counts[length], piece
                length_counts[length] += 1

        return split_document

    pieces = flat_map_rows(docs.select("doc_id", "text"), make_splitter, _PIECE_SCHEMA)
    return pieces.withColumn("task", spark_partition_id())


def _build_slot_table(docs: DataFrame, slots: list[Slot]) -> SizedFrame:
    schema = pa.schema((name, pa.int64()) for name in Slot._fields)
    table = pa.Table.from_pylist([slot._asdict() for slot in slots], schema)
    return SizedFrame(
        docs.sparkSession.createDataFrame(table), len(slots), text_bytes=0
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, token count (`tokens`) and `pieces`.

    A sequence is padded to `capacity` unless its token count is a power of two.
    """
    sorted_parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_parts.alias("parts")
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, part_ids: concat(acc, part_ids)),
        lit(ids_to_bytes([pad_id] * capacity)).substr(lit(1), pad_length * ID_BYTES),
    )
    piece_metadata = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "tokens", piece_metadata.alias("pieces")
    )
