"""Queries that run each operator on a full table in a data directory and return compact rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, sha2, size

from editwake.llm.corpus import read_corpus, text_or_empty
from editwake.llm.licences import train_licence_model
from editwake.llm.lines import remove_repeated_lines
from editwake.llm.mixing import plan_mix, cyclic_weights
from editwake.llm.packing import pack_documents
from editwake.llm.quality import train_quality_model
from editwake.llm.search import quantize, top_inner_products
from editwake.llm.simhash import near_duplicate_groups
from editwake.llm.spans import total_span_length
from editwake.llm.substrings import remove_repeated_substrings
from editwake.llm.supervision import get_labelled_texts
from editwake.llm.tokens import tokenizer_path
from editwake.llm.toxicity import ToxicityModel, train_toxicity_model

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

# Folds held out from classifier training, as (fold index, number of folds).
_QUALITY_TEST_FOLD = (1, 3)
_TOXICITY_TEST_FOLD = (2, 4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2 and 3."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(read_corpus(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_corpus(spark, data_dir), tokenizer_path(TOKENIZER))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal statistics per document."""
    return remove_repeated_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching paragraphs."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return train_licence_model(docs).scan(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a third of the labels held out."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(*_QUALITY_TEST_FOLD)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(get_labelled_texts(docs, labels, "quality"))
    return model.score(docs).select(*_prediction_columns(held_out, QUALITY_THRESHOLD))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, holding out a quarter of the labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~_in_fold(*_TOXICITY_TEST_FOLD)
    )
    return train_toxicity_model(
        get_labelled_texts(read_corpus(spark, data_dir), labels, "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = toxicity_model(spark, data_dir).score(docs)
    return scored.select(
        *_prediction_columns(_in_fold(*_TOXICITY_TEST_FOLD), TOXICITY_THRESHOLD),
        "passages"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each id divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first copy, and count the removed lines and runs."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        total_span_length(col("removed")).alias("n_removed_lines"),
        size("removed").cast("long").alias("n_runs"),
        "removed",
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 2.
    """
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(read_corpus(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )
