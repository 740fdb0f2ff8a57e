"""Deduplicate runs of lines, keeping the first occurrence, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from editwake.llm import line_suffixes
from editwake.llm.corpus import (
    DOCUMENT_KEY,
    pack_and_join,
    document_key,
    text_or_empty,
    unpack_documents,
)
from editwake.llm.line_suffixes import LINE_KEY, line_run_window
from editwake.llm.spans import (
    EMPTY_SPANS_SQL,
    complement_spans,
    merge_spans,
    collect_spans,
)
from editwake.operators.joins import lookup_join
from editwake.operators.running import max_before, with_running_aggregates
from editwake.workspace import ScratchSpace, save


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove runs of lines from each `text` if the same run starts earlier in the corpus.

    By default, runs of any length qualify, so only the first occurrence of a line is kept. With a
    higher `min_lines`, shorter runs are kept unless they have at least `min_chars` characters.

    Lines are compared exactly. Blank lines are ignored and removed only inside a duplicate run.
    Documents are ordered by `doc_id`, and runs never cross document boundaries. The added `removed`
    column lists the deleted line ranges, from `start` (inclusive) to `end` (exclusive).

    Null text stays null, and text with every line removed becomes empty. Null IDs sort last, and
    texts that share an ID are ordered by hash. Rows with the same ID and text count as one document
    and get the same result. An existing `removed` column is replaced; an empty table stays
    empty.
    """
    with ScratchSpace() as scratch:
        repeated_df = line_suffixes.find_repeated_lines(
            scratch.save(_explode_lines(docs), "lines").rows, scratch
        )
        repeated_df = repeated_df.withColumn(
            "need", _min_run_length(min_lines, min_chars)
        ).drop("chars")
        suffixes_df = line_suffixes.rank_suffixes(repeated_df, scratch)
        suffix_array = line_suffixes.build_suffix_array(
            suffixes_df, ["need", "left"], scratch
        )
        duplicates_df = _find_exact_duplicates(suffixes_df, suffix_array).union(
            _find_prefix_duplicates(suffix_array, min_lines, scratch)
        )
        # Use inclusive ends so only overlapping runs merge: blank lines may separate adjacent ones.
        duplicates_df = duplicates_df.toDF(*DOCUMENT_KEY, "start", "end").withColumn(
            "end", col("end") - 1
        )
        spans_df = merge_spans(duplicates_df, DOCUMENT_KEY)
        spans_by_doc = save(collect_spans(spans_df, DOCUMENT_KEY), "later_runs")
    return _remove_line_spans(pack_and_join(docs, spans_by_doc, document_key()))


def _non_blank_line_numbers(lines: Column) -> Column:
    """Return the indices of the non-blank lines."""
    return array_compact(transform(lines, lambda line, i: when(line.rlike(r"\S"), i)))


def _explode_lines(docs: DataFrame) -> DataFrame:
    key_cols = (column.alias(name) for name, column in document_key().items())
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")
    )
    return (
        docs.select(*key_cols, non_blank_lines.alias("lines"))
        .select(*DOCUMENT_KEY, posexplode_outer("lines").alias("line", "text"))
        .filter(col("line").isNotNull())
        .select(
            *LINE_KEY,
            unhex(md5("text")).alias("digest"),
            F.length("text").alias("chars"),
        )
    )


def _min_run_length(min_lines: int, min_chars: int) -> Column:
    """Return the minimum length at which a run starting on this line qualifies for removal."""
    qualifying_lengths = (
        when(
            F.sum("chars").over(line_run_window().rowsBetween(0, length - 1))
            >= min_chars,
            length,
        )
        for length in range(1, min_lines)
    )
    return coalesce(*qualifying_lengths, lit(min_lines))


def _find_exact_duplicates(
    suffixes_df: DataFrame, suffix_array: DataFrame
) -> DataFrame:
    """Return the full spans of all but the first occurrence of each qualifying suffix."""
    duplicates_df = suffixes_df.filter("need <= left").join(
        suffix_array.select("first.*"), LINE_KEY, "left_anti"
    )
    return duplicates_df.select(*LINE_KEY, col("line") + col("left"))


def _find_prefix_duplicates(
    suffix_array: DataFrame, min_lines: int, scratch: ScratchSpace
) -> DataFrame:
    """Return maximal repeat spans for first occurrences that share a prefix with an earlier one.

    The slots between two `lcp` values below a given depth form an LCP interval, whose minimum inner
    value is the repeat length. Any two adjacent lines in a qualifying run also lie in a qualifying
    run of at most `max(min_lines, 2)` lines, so those depths cover all deeper nested intervals.
    """
    depths = sequence("need", least("left", lit(max(min_lines, 2))))
    members_df = suffix_array.filter("need <= left").withColumn(
        "depth", explode(depths)
    )
    interval_start = when(col("lcp") < col("depth"), col("slot"))
    members_df = with_running_aggregates(
        members_df, ["depth"], ["slot"], opened=max_before(interval_start)
    ).select(
        *("depth", "first"),
        coalesce(interval_start, "opened").alias("interval"),
        when(interval_start.isNull(), col("lcp")).alias("inner_lcp"),
    )
    members_df = scratch.save(members_df, "interval_members").rows
    repeats = members_df.groupBy("depth", "interval").agg(
        F.min("first").alias("original"), F.min("inner_lcp").alias("length")
    )
    repeats = scratch.save(repeats.filter("length is not null"), "repeats")
    duplicates_df = lookup_join(members_df, repeats, ["depth", "interval"]).filter(
        "first != original"
    )
    return duplicates_df.select("first.*", col("first.line") + col("length"))


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans in a sorted array of non-overlapping spans."""
    first_spans = F.filter(
        spans, lambda span, i: ~span["start"].eqNullSafe(get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~span["end"].eqNullSafe(get(spans, i + 1).start)
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_line_spans(df: DataFrame) -> DataFrame:
    """Remove `spans` (inclusive ranges of non-blank line indices) from the documents in `row`."""

    def to_original_span(span: Column) -> Column:
        start, last = (
            get("numbers", i.cast("int")) for i in (span["start"], span["end"])
        )
        return struct(
            start.cast("long").alias("start"), (last + 1).cast("long").alias("end")
        )

    def slice_lines(span: Column) -> Column:
        return F.slice("lines", span["start"] + 1, span["end"] - span["start"])

    annotated_df = (
        df.withColumn("lines", when(col("spans").isNotNull(), split("row.text", "\n")))
        .withColumn("numbers", explode(array(_non_blank_line_numbers(col("lines")))))
        .withColumn("runs", explode(array(transform("spans", to_original_span))))
        .withColumn("removed", _merge_adjacent_spans(col("runs")))
    )
    remaining_lines = flatten(
        transform(complement_spans(col("removed"), size("lines")), slice_lines)
    )
    return unpack_documents(
        annotated_df,
        text=coalesce(array_join(remaining_lines, "\n"), "row.text"),
        removed=coalesce("removed", expr(EMPTY_SPANS_SQL)),
    )
