"""Mix sources according to target weights, using only the DataFrame API.

Each source gets a target size and is repeated for as many full epochs as fit. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document's key is an
exponential variate divided by its quality, and the smallest keys are taken until the target is met.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.expressions import null_to_empty, flatten_row_struct, word_count
from ridetime.relations import null_safe_join
from ridetime.sources.scratch import lookup_table, working_copies

_MIN_QUALITY = 1e-6
_MAX_QUALITY = 1e6
# Bin widths for the coarse-to-fine search for each source's cutoff key. None means exact keys.
_BIN_WIDTHS = (2.0**-6, 2.0**-18, None)


@dataclass(frozen=True)
class MixRules:
    # The size of the mix, as a multiple of the size of the corpus.
    budget: float = 1.5
    # The maximum number of times a document may appear in the mix.
    max_epochs: int = 2
    seed: int = 1


def prose_ratio(text: Column | str) -> Column:
    """Return a simple quality weight: the fraction of characters that are letters or whitespace."""
    non_prose_count = F.regexp_count(null_to_empty(text), F.lit(r"[^\p{L}\s]"))
    return 1 - F.try_divide(non_prose_count, F.length(text))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    rules: MixRules = MixRules(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``copies`` and the size ``taken``.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source, and sources without
    a positive weight are excluded. The budget is allocated by weight, and whatever a source can't
    fill within ``max_epochs`` is redistributed to the others. Documents are never split, so a
    source misses its target by at most half a document. Duplicate rows share a sampling key and
    count as one document for that bound.

    ``size`` defaults to the word count; null or negative values are treated as 0. ``quality``
    defaults to :func:`prose_ratio`; null, NaN and values below 1e-6 are treated as 1e-6.
    """
    size = word_count("text") if size is None else size
    quality = prose_ratio("text") if quality is None else quality
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        "source",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        _sampling_key(quality, rules.seed).alias("key"),
    )
    with working_copies(docs.sparkSession, "mix") as materialize:
        sizes_df = materialize(keyed_df.drop("row"))
        totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        source_weights_df = weights.groupBy("source").agg(
            F.sum("weight").alias("weight")
        )
        targets_df = _compute_source_targets(
            materialize(
                null_safe_join(totals_df, source_weights_df, ["source"], "left")
            ),
            rules,
        )
        cutoffs_df = _find_cutoff_keys(sizes_df, targets_df)
        quotas_df = lookup_table(
            null_safe_join(targets_df, cutoffs_df, ["source"], "left")
        )

    is_sampled = F.expr("key < last_key OR key = last_key AND takes_last")
    copies = F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    return flatten_row_struct(
        null_safe_join(keyed_df, quotas_df, ["source"], "left"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=copies,
        taken=copies * F.col("size"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    rules: MixRules = MixRules(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Repeat each row as planned by :func:`plan_mix`, numbering the copies from 0 in ``epoch``."""
    size = word_count("text") if size is None else size
    quality = prose_ratio("text") if quality is None else quality
    input_cols = (
        "doc_id",
        "text",
        "source",
        size.alias("size"),
        quality.alias("quality"),
    )
    wrapped_df = docs.select(F.struct("*").alias("row"), *input_cols)
    plan_df = plan_mix(wrapped_df, weights, rules, F.col("size"), F.col("quality"))
    repeats = F.posexplode(F.array_repeat(F.lit(0), "copies")).alias("epoch", "zero")
    return flatten_row_struct(plan_df.select("row", repeats), epoch=F.col("epoch"))


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return the log of the sampling key. Hashing keeps it stable across retries and reruns."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY))
    return F.log(-F.log(uniform) / F.least(rate, F.lit(_MAX_QUALITY)))


def _compute_source_targets(sources_df: DataFrame, rules: MixRules) -> DataFrame:
    """Add each source's ``target`` size, full ``epochs`` and remainder to sample (``rest``)."""
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_size = rules.max_epochs * size
    size_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (size_per_weight * weight < max_size)
        total_size, capped_size, uncapped_weight, num_uncapped = sources_df.agg(
            F.sum(size),
            F.sum(F.when(~is_uncapped & (weight > 0), max_size).otherwise(0)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            break
        size_per_weight = (rules.budget * total_size - capped_size) / uncapped_weight
        prev_num_uncapped = num_uncapped
    target = F.least(size_per_weight * weight, max_size.cast("double"))
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources_df.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _find_cutoff_keys(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the key at which each source's cumulative size, in key order, reaches ``rest``.

    Sizes are summed over bins of keys, and only the bin containing the cutoff is refined. This
    limits each window partition to a few thousand rows, even if one source dominates the corpus.
    """
    candidates_df = null_safe_join(
        sizes_df, lookup_table(targets_df.select("source", "rest")), ["source"]
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("cell")
    ) - F.col("size")
    for width in _BIN_WIDTHS:
        candidates_df = candidates_df.withColumn(
            "cell", F.floor(F.col("key") / width) if width else F.col("key")
        )
        bins_df = candidates_df.groupBy("source", "rest", "cell").agg(
            F.sum("size").alias("size")
        )
        remaining_df = bins_df.withColumn("rest", F.col("rest") - preceding_size)
        cutoff_bins_df = remaining_df.filter("0 < rest AND rest <= size")
        if width:
            lookup_df = lookup_table(cutoff_bins_df.drop("size"))
            candidates_df = null_safe_join(
                candidates_df.drop("rest"), lookup_df, ["source", "cell"]
            )
    return cutoff_bins_df.selectExpr(
        "source", "cell AS last_key", "2 * rest >= size AS takes_last"
    )
