"""Temperature-based source mixing, using only built-in DataFrame functions.

A source's weight is its token share raised to an exponent, then normalised: 1 preserves the
original proportions and 0 gives uniform weights. Its quota is its weight times the token budget.
Each source's documents are hashed into blocks. Blocks are permuted every epoch, and the final epoch
is cut off before the document that would exceed the quota.

A source with n documents has about sqrt(n) blocks of sqrt(n) documents, so no window partition
holds an entire source. Sampling needs only one cutoff row per source, so the texts do not need to
be shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fivestack.llm.frames import broadcast_if_small, sanitized_text
from fivestack.sources.scratch import materialize, materialized

TARGET_ENTROPY = 0.98
MAX_EPOCHS = 4.0

_BISECTIONS_PER_PASS = 7
_PASSES = 4
_ADDED_COLUMNS = ("n_tokens", "weight", "block", "epoch", "position")


def _unnormalised_weight(exponent: Column | float) -> Column:
    return F.pow("source_tokens", exponent)


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], budget: int
) -> list[Row]:
    """Return the weight ``entropy`` and the maximum ``epochs`` across sources for each exponent."""
    raw_weight = _unnormalised_weight(F.col("exponent"))
    total_weight = F.sum(raw_weight)
    trials = (
        sources.withColumn("exponent", F.explode(F.lit(exponents)))
        .groupBy("exponent")
        .agg(
            (
                F.log(total_weight)
                - F.sum(raw_weight * F.log(raw_weight)) / total_weight
            ).alias("entropy"),
            (F.max(raw_weight / F.col("source_tokens")) * budget / total_weight).alias(
                "epochs"
            ),
        )
    )
    return sorted(trials.collect())


def find_exponent(
    sources: DataFrame, budget: int, min_entropy: float, max_epochs: float
) -> float:
    """Find the largest exponent, up to 1, at which ``min_entropy`` or ``max_epochs`` is reached.

    Both metrics increase as the exponent decreases, which allows bisection. Each pass over the
    ``source_tokens`` of ``sources`` evaluates every possible midpoint of the next few steps.
    """

    def meets_stop_condition(trial: Row) -> bool:
        return trial.entropy >= min_entropy - 1e-12 or trial.epochs > max_epochs

    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
        trials = _evaluate_exponents(sources, exponents, budget)
        low_index = max(
            (step for step, trial in enumerate(trials) if meets_stop_condition(trial)),
            default=0,
        )
        if low_index == steps:
            return high
        low, high = exponents[low_index], exponents[low_index + 1]
    return low if trials[low_index].epochs <= max_epochs else high


def _compute_quotas(
    sources: DataFrame, budget: int | None, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``weight`` and ``quota``, split into ``full_epochs`` and ``remainder``."""
    source_count, total_tokens = sources.agg(
        F.count("*"), F.sum("source_tokens")
    ).first()
    total_tokens = total_tokens or 0
    budget = int(
        min(total_tokens if budget is None else budget, max_epochs * total_tokens)
    )
    exponent = 1.0
    if source_count > 1:
        min_entropy = target_entropy * math.log(source_count)
        exponent = find_exponent(sources, budget, min_entropy, max_epochs)
    weight = _unnormalised_weight(exponent) / (
        sources.agg(F.sum(_unnormalised_weight(exponent))).first()[0] or 1.0
    )
    quotas = sources.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )
    return quotas.withColumns(
        {
            "full_epochs": F.expr("quota DIV source_tokens"),
            "remainder": F.col("quota") % F.col("source_tokens"),
        }
    )


def _shuffle_position(
    seed: int, source: Column, epoch: Column, block: Column
) -> Column:
    """Return a block's position in an epoch's permutation, in the range [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), source, epoch, block), 11) / 2**53
    )


def _find_first_overflow_rows(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return the first row per source whose running token total exceeds ``remainder``.

    ``remainder`` is updated to the number of tokens still available before that row.
    """
    running_window = (
        Window.partitionBy("source")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_tokens = (
        F.col("remainder") - F.sum("tokens").over(running_window) + F.col("tokens")
    )
    is_first_overflow = (F.col("remainder") >= 0) & (
        F.col("remainder") < F.col("tokens")
    )
    return (
        df.withColumn("remainder", remaining_tokens)
        .filter(is_first_overflow)
        .drop("tokens")
    )


def _add_epoch_cutoffs(
    doc_token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add the final epoch's cutoff (``place``, ``block`` and ``lot``) to each quota."""
    docs_with_blocks = doc_token_counts.join(
        broadcast_if_small(quotas), "source"
    ).withColumn("block", F.pmod("lot", "blocks"))
    block_position = _shuffle_position(
        seed, F.col("source"), F.col("full_epochs"), F.col("block")
    )
    blocks = docs_with_blocks.groupBy(*quotas.columns, "block").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_blocks = _find_first_overflow_rows(
        blocks.withColumn("place", block_position), "place", "block"
    )
    cutoff_block_docs = docs_with_blocks.select(
        "source", "block", "lot", "tokens"
    ).join(
        broadcast_if_small(materialize(cutoff_blocks, "last-blocks")),
        ["source", "block"],
    )
    return _find_first_overflow_rows(cutoff_block_docs, "lot")


def _sample_documents(docs: DataFrame, cutoffs: DataFrame, seed: int) -> DataFrame:
    """Emit each document once per full epoch, and once more if it sorts before the cutoff."""
    source = F.struct("doc.source")
    doc_hash = F.xxhash64(F.lit(seed), "doc.doc_id")
    block = F.pmod(doc_hash, "stop.blocks")
    full_epochs = F.col("stop.full_epochs")
    sort_key = F.struct(
        _shuffle_position(seed, source, full_epochs, block).alias("place"),
        block.alias("block"),
        doc_hash.alias("lot"),
    )
    has_remainder = F.col("stop.quota") % F.col("stop.source_tokens") > 0
    is_before_cutoff = has_remainder & (
        sort_key < F.struct("stop.place", "stop.block", "stop.lot")
    )
    sample_count = full_epochs + is_before_cutoff.cast("long")
    total_epochs = full_epochs + F.when(has_remainder, F.col("stop.place")).otherwise(
        0.0
    )

    def build_schedule_entry(epoch: Column) -> Column:
        position = (
            epoch + _shuffle_position(seed, source, epoch, block)
        ) / total_epochs
        return F.struct(epoch.alias("epoch"), position.alias("position"))

    schedule_entries = F.transform(
        F.sequence(F.lit(0).cast("long"), sample_count - 1), build_schedule_entry
    )
    return (
        docs.alias("doc")
        .join(broadcast_if_small(cutoffs).alias("stop"), source == F.col("stop.source"))
        .filter(sample_count > 0)
        .select(
            "doc.*", "stop.weight", block.alias("block"), F.inline(schedule_entries)
        )
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture from ``docs (doc_id, source, text)``, with one row per sampled occurrence.

    ``budget`` is in tokens and defaults to the corpus size. ``target_entropy`` is a fraction of the
    entropy of uniform weights. Each source is capped at ``max_epochs`` epochs, even if the entropy
    target or budget is then missed. ``tokens`` is the token count per document and defaults to the
    word count.

    Adds or overwrites ``n_tokens``, the source's ``weight``, ``block``, ``epoch`` (zero-based) and
    ``position``. Sorting by ``position``, which ranges from 0 to 1, evenly interleaves the blocks of
    all sources.

    Null sources and ids are treated as ordinary values. Rows with the same source and id are sampled
    together, and each counts towards the quota. Null or blank texts have zero tokens and are sampled
    with their block, but sources with no tokens are excluded. Documents are never truncated, so a
    source may fall short of its quota by less than one document. Sources of equal size get equal
    weights. Empty input returns an empty DataFrame.
    """
    token_count = (
        F.regexp_count(sanitized_text(), F.lit(r"\S+")) if tokens is None else tokens
    )
    docs_with_counts = docs.withColumn(
        "n_tokens", F.greatest(token_count.cast("long"), F.lit(0))
    )
    docs_with_counts = docs_with_counts.drop(*_ADDED_COLUMNS[1:])
    # Wrap the source in a struct to make the join key null-safe.
    keys = [
        F.struct("source").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
    ]
    with materialized(
        docs_with_counts.groupBy(keys).agg(F.sum("n_tokens").alias("tokens")), "units"
    ) as doc_token_counts:
        sources = doc_token_counts.groupBy("source").agg(
            F.sum("tokens").alias("source_tokens"),
            F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
        )
        sources = materialize(sources.filter(F.col("source_tokens") > 0), "sources")
        quotas = _compute_quotas(sources, budget, target_entropy, max_epochs)
        cutoffs = materialize(
            _add_epoch_cutoffs(doc_token_counts, quotas, seed), "stops"
        )
    return _sample_documents(docs_with_counts, cutoffs, seed)
