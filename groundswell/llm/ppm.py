"""Language-model scoring using prediction by partial matching (Cleary and Witten, 1984).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model escapes to the next shorter one, excluding the symbols already ruled out. Escape
probabilities are estimated with Howard's method D, and a shorter context counts a symbol once for
each longer context in which it was novel (update exclusion).

The trie branches on the bytes preceding a symbol, nearest first, so it can be sharded into subtries
at its third level. Each task builds a subset of the subtries, receives their parent nodes, and
scores every corpus n-gram in them. Only the two levels above the parents are replicated to all
tasks.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.llm.documents import stored, select_texts
from groundswell.llm.texts import Texts, read_uint64_windows
from groundswell.llm.token_tables import count_tokens, sum_over_tokens

# Pads the start and end of each text. This byte never occurs in UTF-8.
BOUNDARY_SYMBOL = 0xFF
ALPHABET_SIZE = 256
SUBTRIE_DEPTH = 3
GRAMS_PER_SHARD = 1 << 18

# The n-grams and counts of one trie level. An n-gram is a context followed by a symbol, encoded as
# a little-endian integer, so dropping the lowest byte gives its parent.
TrieLevel = tuple[np.ndarray, np.ndarray]


def score_with_ppm(docs: DataFrame, is_training: Column, order: int = 4) -> DataFrame:
    """Score every document with a byte-level model trained on the rows matching `is_training`.

    Each text is encoded as UTF-8 bytes, with A-Z lowercased, plus one end symbol. `order` is the
    maximum context length, from 2 to 6 bytes. A subtrie is never split, but has at most
    `max(256 ** (order - 2), 256)` n-grams regardless of corpus size.

    Returns `doc_id`, `n_symbols`, `score` (the log10 probability of the text) and `bits` (its code
    length). Null or empty text consists of the end symbol only. With no training data, every symbol
    costs 8 bits. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be between 2 and 6")
    texts = select_texts(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    tokenize = partial(_extract_ngrams, order=order)
    ngram_scores = stored(
        _score_ngrams(stored(count_tokens(texts, tokenize, "is_training")), order)
    )
    doc_scores = sum_over_tokens(texts, tokenize, ngram_scores, ["score"])
    return doc_scores.selectExpr(
        "doc_id", "n_tokens AS n_symbols", "score", "-score / log10(2) AS bits"
    )


def _extract_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(column).lowered()
    padded = np.insert(texts.data, np.repeat(texts.offsets, order), BOUNDARY_SYMBOL)
    rows = np.arange(len(column))
    # Only the first boundary symbol after a text is predicted; the rest serve as context.
    is_predicted = np.ones(len(padded) - order, bool)
    is_predicted[(texts.offsets[1:] + order * rows)[:, None] + np.arange(1, order)] = (
        False
    )
    ngrams = read_uint64_windows(padded)[: len(is_predicted)] & np.uint64(
        ALPHABET_SIZE ** (order + 1) - 1
    )
    return ngrams[is_predicted].view(np.int64), texts.offsets + np.arange(
        len(column) + 1
    )


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's `score`, the log10 probability of its symbol given its context."""
    depth = min(SUBTRIE_DEPTH, order)

    def truncate_context(context_bytes: int) -> Column:
        return F.shiftright("token", 8 * (order - context_bytes))

    def count_by_parent(ngrams: DataFrame) -> DataFrame:
        return ngrams.groupBy(F.shiftright("gram", 8).alias("gram")).count()

    roots = (
        counts.filter("marked > 0")
        .select(truncate_context(depth).alias("gram"))
        .distinct()
    )
    parents = stored(count_by_parent(roots))
    # Safe to collect: this level has at most 256 * 256 n-grams.
    top_levels = _build_trie_levels(
        _to_trie_level(count_by_parent(parents).toArrow()), depth - 2, 0
    )

    def score_shard(subtries: pa.Table, shard_parents: pa.Table) -> pa.Table:
        ngrams = subtries["token"].to_numpy()
        train_counts = subtries["marked"].to_numpy()
        subtrie_levels = _build_trie_levels(
            (ngrams[train_counts > 0], train_counts[train_counts > 0]), order, depth
        )
        scores = _log10_probabilities(
            top_levels | {depth - 1: _to_trie_level(shard_parents)} | subtrie_levels,
            ngrams,
            order,
        )
        return subtries.select(["token", "total"]).append_column("score", [scores])

    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(4 * n_partitions, counts.count() // GRAMS_PER_SHARD)
    sharded = counts.withColumn(
        "shard",
        F.pmod(F.xxhash64(truncate_context(depth) % ALPHABET_SIZE**depth), n_shards),
    )
    n_parent_contexts = ALPHABET_SIZE ** (depth - 1)
    required_nodes = sharded.select(
        "shard", (truncate_context(depth - 1) % n_parent_contexts).alias("node")
    ).distinct()
    parents_by_shard = required_nodes.join(
        parents.withColumn("node", F.col("gram") % n_parent_contexts), "node"
    )
    cogrouped = sharded.groupBy("shard").cogroup(
        stored(parents_by_shard).groupBy("shard")
    )
    return cogrouped.applyInArrow(score_shard, "token long, total long, score double")


def _to_trie_level(ngrams: pa.Table) -> TrieLevel:
    return ngrams["gram"].to_numpy(), ngrams["count"].to_numpy()


def _build_trie_levels(
    deepest_level: TrieLevel, depth: int, min_depth: int
) -> dict[int, TrieLevel]:
    """Build the trie levels from `depth` up to `min_depth`, keyed by context length."""
    levels = {depth: deepest_level}
    for parent_depth in reversed(range(min_depth, depth)):
        levels[parent_depth] = tuple(
            np.unique(levels[parent_depth + 1][0] >> 8, return_counts=True)
        )
    return levels


def _log10_probabilities(
    trie: Mapping[int, TrieLevel], ngrams: np.ndarray, order: int
) -> np.ndarray:
    scores = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_weight = np.zeros(len(ngrams), np.int64)
    for depth in range(order, -1, -1):
        known_ngrams, counts = trie[depth]
        known_contexts = known_ngrams % ALPHABET_SIZE**depth
        contexts = ngrams % ALPHABET_SIZE**depth
        # Method D: a symbol's first occurrence contributes half of its count to the escape.
        symbol_weight = _sum_by_key(known_ngrams, 2 * counts - 1, ngrams)
        escape_weight = _sum_by_key(known_contexts, np.ones_like(counts), contexts)
        total_weight = (
            _sum_by_key(known_contexts, 2 * counts, contexts) - excluded_weight
        )
        has_context = escape_weight > 0
        is_escape = symbol_weight == 0
        probabilities = (
            np.where(is_escape, escape_weight, symbol_weight)[has_context]
            / total_weight[has_context]
        )
        scores[pending[has_context]] += np.log10(probabilities)
        pending = pending[is_escape]
        ngrams = ngrams[is_escape] >> 8
        if not len(pending):
            return scores
        if depth:
            parents, parent_counts = trie[depth - 1]
            parent_weights = _sum_by_key(
                parents, 2 * parent_counts - 1, known_ngrams >> 8
            )
            excluded_weight = _sum_by_key(
                known_contexts, parent_weights, contexts[is_escape]
            )
    scores[pending] -= np.log10(ALPHABET_SIZE - len(trie[0][0]))
    return scores


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the sum of the values for each key in `query_keys`."""
    order = np.argsort(keys)
    keys = keys[order]
    prefix_sums = np.concatenate([[0], np.cumsum(values[order])])
    return (
        prefix_sums[np.searchsorted(keys, query_keys, "right")]
        - prefix_sums[np.searchsorted(keys, query_keys)]
    )
