"""Mix the sources of a corpus to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit in its target. For the remainder, each
document is assigned an exponential sampling key scaled by its quality. Sorting by that key gives a
weighted sample without replacement, from which documents are taken until the word budget is met.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundswell.llm.documents import (
    WORD_PATTERN,
    join_with_auto_broadcast,
    deduplicate_by_key,
    stored,
    select_texts,
    pack_documents,
)
from groundswell.llm.quality import SYMBOL_PATTERN

BLOCK_ROWS = 1 << 16
LEAST_BLOCKS = 64
MIN_QUALITY = 1e-12


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` to the sources round-robin, in order of source name."""
    return F.lit(list(map(float, weights)))[(F.col("rank") % len(weights)).cast("int")]


def prose_quality() -> Column:
    """Return a quality score for `text`: 1 with no markup symbols, 0.5 when they make up 1%."""
    symbol_ratio = F.regexp_count("text", F.lit(SYMBOL_PATTERN)) / F.greatest(
        F.length("text"), F.lit(1)
    )
    return 1 / (1 + 100 * symbol_ratio)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `share` times the total word count is split across sources by `weight`, an
    expression over the source name (`source`) and its zero-based position (`rank`, in code point
    order, nulls last). Each target is capped at `max_epochs` times the source's word count, and the
    excess is redistributed to the other sources by weight. `quality` is an expression over the
    columns of `docs`. Documents are never split, so a source misses its target by at most half a
    document. The result is deterministic for a given `seed`.

    Returns `doc_id`, `source`, `size` (words), `source_size`, `target`, `copies` and `taken`
    (words across all copies). Null text has size 0, and a null source is treated as a separate
    source. Null or negative weights count as 0, and documents with non-positive quality sort last.
    Ties are broken by id. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    keyed_docs = stored(_assign_sampling_keys(docs, quality, seed))
    sources = _rank_sources(keyed_docs).withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, share), "most"
    ).alias("target")
    with_totals = _with_cumulative_words(
        keyed_docs, sources.select("name", "source_size", target)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    budget = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (F.col("before") + F.col("size") / 2 < budget).cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return with_totals.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with one row per copy in `plan`, numbered from 1 in `epoch`.

    Any existing `epoch` column in `docs` is overwritten.
    """
    copy_counts = plan.filter("copies > 0").select("doc_id", "copies")
    selected_docs = join_with_auto_broadcast(
        pack_documents(deduplicate_by_key(docs)), copy_counts, "inner"
    )
    copies = selected_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )
    doc_with_epoch = F.col("document").withField("epoch", F.col("epoch"))
    return copies.select(doc_with_epoch.alias("copy")).select("copy.*")


def _assign_sampling_keys(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    """Assign sampling keys. `name` is a non-null join key for `source` that sorts nulls last."""
    capped_quality = F.least(
        F.nanvl(F.zeroifnull(quality.cast("double")), F.lit(0)), F.lit(1e300)
    )
    clamped_quality = F.greatest(capped_quality, F.lit(MIN_QUALITY)).alias("quality")
    # Derive the random value from the id so that task retries are deterministic.
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    return select_texts(docs, F.col("source").cast("string"), clamped_quality).select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("~")).alias("name"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (-F.log(uniform) / F.col("quality")).alias("key"),
    )


def _rank_sources(keyed_docs: DataFrame) -> DataFrame:
    """Compute each source's `source_size` and `rank`, ranking range partitions in parallel."""
    sizes = keyed_docs.groupBy("name", "source").agg(F.sum("size").alias("source_size"))
    partitioned = stored(
        sizes.repartitionByRange("name").withColumn("range", F.spark_partition_id())
    )
    partition_offsets, running_count = {-1: 0}, 0
    for partition_id, count in sorted(partitioned.groupBy("range").count().collect()):
        partition_offsets[partition_id], running_count = (
            running_count,
            running_count + count,
        )
    offsets = F.map_from_arrays(
        F.lit(list(partition_offsets)), F.lit(list(partition_offsets.values()))
    )
    local_rank = F.row_number().over(Window.partitionBy("range").orderBy("name")) - 1
    return stored(
        partitioned.withColumn(
            "rank", offsets[F.col("range")].cast("long") + local_rank
        )
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for words per unit weight by water-filling until the capped sources stop changing."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("most") < F.col("weight") * words_per_weight
        remaining_words, uncapped_weight, n_capped = sources.agg(
            F.sum(
                share * F.col("source_size")
                - F.when(is_capped, F.col("most")).otherwise(0)
            ),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _with_cumulative_words(keyed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the source columns and add `before`, the source's total words with smaller keys.

    The running sum is computed within blocks of keys, and across blocks using one row per block.
    The log of an exponential key has a density below 0.37 regardless of the quality scores, so
    equal-width bins in log space bound the size of every block.
    """
    block_scale = max(keyed_docs.count() // BLOCK_ROWS, LEAST_BLOCKS)
    binned_docs = keyed_docs.withColumn("block", F.floor(F.log("key") * block_scale))
    word_sum = F.sum("size")
    source_window = Window.partitionBy("name").orderBy("block")
    prior_block_words = (F.sum(word_sum).over(source_window) - word_sum).alias(
        "carried"
    )
    block_offsets = (
        binned_docs.groupBy("name", "block")
        .agg(prior_block_words)
        .join(sources, "name")
    )
    block_window = Window.partitionBy("name", "block").orderBy("key", "doc_id")
    words_before = F.col("carried") + word_sum.over(block_window) - F.col("size")
    return binned_docs.join(block_offsets, ["name", "block"]).withColumn(
        "before", words_before
    )
