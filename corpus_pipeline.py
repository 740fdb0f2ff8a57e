"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the document schema and pass extra columns through unchanged, regardless of their names.
Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from editwake.llm import queries
from editwake.llm.corpus import read_corpus, unpack_documents
from editwake.llm.lines import remove_repeated_lines
from editwake.llm.mixing import mix_sources
from editwake.llm.packing import assemble_sequences, pack_documents
from editwake.llm.simhash import drop_near_duplicates
from editwake.llm.tokens import tokenizer_path
from editwake.workspace import releasing_saved, save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`.

    Rows are classified by text only, so duplicates get the same result regardless of their ids.
    Null and empty texts are kept. If there are no labels, all rows are kept.
    """
    return queries.toxicity_model(spark, sf_dir).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents left blank.

    `n_chars` is recomputed for modified documents. Null and blank input texts are unchanged. Null
    ids sort last. Rows with the same id and text count as one document and are kept or dropped
    together.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    is_unchanged = size("removed") == 0
    filtered_df = deduped_df.filter(
        is_unchanged | col("text").rlike(r"\S")
    ).withColumnRenamed("document", "row")
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_documents(filtered_df, text=col("text"), n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates.

    Null and blank texts form one component. Null ids sort last, ties on id are broken by text
    hash, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their id.

    Null is treated as a regular source, and a null text has size 0. Duplicate rows all count,
    and each is sampled the same number of times.
    """
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens.

    A null or empty text yields only the end token. Each duplicate row is packed separately under
    its `doc_id`, which may be null. Columns other than the id and text are ignored.
    """
    return pack_documents(docs, tokenizer_path(queries.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        stage_output = save(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.files.remove()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("out", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    with releasing_saved():
        chunks_df = run(SparkSession.builder.getOrCreate(), args.data)
        assemble_sequences(chunks_df).write.parquet(args.out)


if __name__ == "__main__":
    main()
