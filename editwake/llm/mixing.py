"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from editwake.llm.corpus import pack_and_join, text_or_empty, unpack_documents
from editwake.operators.joins import lookup_join
from editwake.operators.running import sum_after, sum_before, with_running_aggregates
from editwake.workspace import SizedFrame, ScratchSpace, save

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

_SAMPLING_HASH_RANGE = 2**53


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to `default`."""

    def get_weight(source: Column, index: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin in source order."""
    return lambda source, index: get(
        lit(list(weights)), (index % len(weights)).cast("int")
    )


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(docs: DataFrame, weight_fn: WeightFunction, **options) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by its copy count from `plan_mix`."""
    plan = _with_copy_counts(docs, weight_fn, **options)
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def plan_mix(docs: DataFrame, weight_fn: WeightFunction, **options) -> DataFrame:
    """Add each document's `size` and `copies`, and its source's `source_size` and `target`.

    A budget of `budget_ratio` (default 1.0) times the corpus size is allocated to sources by
    weight. Each target is capped at `max_repeats` (default 3.0) times its source's size, and the
    excess is redistributed by weight. With sampling rate `target / source_size`, a document gets
    floor(rate) copies, plus one with probability equal to the rate's fractional part. Sampling uses
    a hash of `seed`, `doc_id` and text, so it is deterministic. `size_fn` computes the size of a
    text and defaults to its word count.

    A few long documents can push a small source far from its target by chance. Sampling is
    therefore run `draws` (default 16) times, and each source keeps the draw closest to its target.
    With `draws=1`, distinct documents are sampled strictly independently.

    Null text has size 0, and a null source is treated as a regular source. A source with size 0 or
    no positive weight has target 0 and gets no copies. Duplicate rows are all counted and get the
    same sampling outcome. Existing columns with the output names are overwritten. Empty input
    produces empty output.
    """
    plan = _with_copy_counts(docs, weight_fn, **options)
    added_columns = ("size", "source_size", "target", "copies")
    return unpack_documents(plan, **{name: col(name) for name in added_columns})


def _with_copy_counts(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_ratio: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    draws: int = 16,
    size_fn: Callable[[Column], Column] = word_count,
) -> DataFrame:
    if draws < 1:
        raise ValueError("draws must be at least 1")
    text = text_or_empty("row.text")
    sampling_columns = {
        "size": size_fn(text),
        "ticket": xxhash64(lit(seed), "row.doc_id", text),
    }
    with ScratchSpace() as scratch:
        packed = docs.select("source", struct("doc_id", "text").alias("row"))
        doc_sizes = scratch.save(
            packed.withColumns(sampling_columns).drop("row"), "sizes"
        ).rows
        sources = scratch.save(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = scratch.save(
            _compute_source_targets(sources.rows, weight_fn, budget_ratio, max_repeats),
            "targets",
        )
        best_draws = save(_select_best_draws(doc_sizes, targets, draws), "source_draws")
    plan = pack_and_join(docs, best_draws, {"key": _source_key()})
    return plan.withColumns(sampling_columns).withColumn("copies", _copy_count())


def _copy_count() -> Column:
    """Stochastically round `rate`, using a hash of `ticket` and `draw` as the random value."""
    uniform = (
        pmod(xxhash64("ticket", "draw"), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )
    base_copies = floor("rate")
    return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast("int")


def _select_best_draws(
    doc_sizes: DataFrame, targets: SizedFrame, draws: int
) -> DataFrame:
    """Add to each target the first `draw` with the lowest absolute error, without reading text."""
    target_columns = targets.rows.columns
    abs_error = F.abs(col("taken") - col("target"))
    return (
        lookup_join(doc_sizes.withColumn("key", _source_key()), targets, ["key"])
        .withColumn("draw", explode(sequence(lit(1), lit(draws))))
        .groupBy(*target_columns, "draw")
        .agg(F.sum(col("size") * _copy_count()).alias("taken"))
        .groupBy(*target_columns)
        .agg(min_by("draw", struct(abs_error, "draw")).alias("draw"))
    )


def _source_key() -> Column:
    """Build a non-null join key for `source` that sorts the null source last."""
    return coalesce(concat(lit("named "), "source"), lit("unnamed"))


def _compute_source_targets(
    sources: DataFrame,
    weight_fn: WeightFunction,
    budget_ratio: float,
    max_repeats: float,
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using non-iterative water-filling.

    Sources reach their caps in order of cap / weight. For any source, assuming all earlier ones
    are capped gives a lower bound on the allocation per unit of weight. The largest bound is exact.
    """
    keyed = sources.withColumn("key", _source_key())
    weight = greatest(weight_fn(col("source"), col("place")).cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    weighted = with_running_aggregates(
        keyed, [], ["key"], place=sum_before(lit(1))
    ).withColumns({"weight": weight, "cap": when(weight > 0, cap).otherwise(0.0)})
    running_totals = with_running_aggregates(
        weighted.withColumn("capped_at", try_divide("cap", "weight")),
        [],
        ["capped_at", "key"],
        capped=sum_before("cap"),
        later_weight=sum_after("weight"),
    )
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    lower_bound = try_divide(
        budget - col("capped"), col("weight") + col("later_weight")
    )
    size_per_weight = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least("cap", col("weight") * size_per_weight)
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(max_repeats))
    return weighted.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )
