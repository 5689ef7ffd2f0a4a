"""Quality filtering with interpretable rules learned from labelled documents.

All statistics and rules are row-level Spark expressions, so evaluation does not shuffle the texts
or run Python on the executors.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.llm.decision_list import DecisionList, fit_decision_list
from groundswell.llm.documents import (
    WORD_PATTERN,
    bind,
    sample_labelled_texts,
    select_texts,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, most_examples: int = 20_000
) -> DecisionList:
    """Train a decision list for filtering documents from `labels` (`doc_id`, `quality` 0 or 1).

    The rules are fitted to the statistics of at most `most_examples` labelled documents. Null
    labels and labels for unknown documents are ignored. If none remain, every document is kept.
    """
    features = _quality_features()
    sample = _compute_text_stats(
        sample_labelled_texts(select_texts(docs), labels, "quality", most_examples)
    )
    rows = sorted(
        sample.select(F.xxhash64("doc_id"), "label", *features.values()).collect()
    )
    feature_table = pd.DataFrame(
        [row[2:] for row in rows], columns=list(features), dtype=float
    )
    return fit_decision_list(feature_table, np.array([row.label for row in rows], bool))


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each document's statistics and whether it passes the filter (`kept`).

    - `n_words`, `n_distinct_words` and `word_chars` (the number of code points in words).
    - `n_symbols`, `n_capitals` and `n_non_letters`: counts of each character class in words.
    - `n_lines`: lines containing a word, of which `n_dup_lines` duplicate an earlier line.
    - `n_repeat_words`: words covered by 8-word windows that occur more than once in the text.
    - `base_failed`: too few words, or too many repeated words. These documents are never kept.
    - `rule`: the learned rule that matches the document, if any.

    Null or empty text has all counts 0 and fails. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    n_words = F.col("n_words")
    features = _quality_features()
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rules.verdict(features),
        "rule": rules.reason(features),
    }
    return _compute_text_stats(select_texts(docs)).withColumns(result_columns)


def _compute_text_stats(texts: DataFrame) -> DataFrame:
    token_columns = {
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(bind(F.col("words"), _windows), _count_words_in_repeats),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]")),
    }
    passthrough_columns = [name for name in texts.columns if name != "text"]
    stat_columns = (count.cast("long").alias(name) for name, count in counts.items())
    return texts.withColumns(token_columns).select(*passthrough_columns, *stat_columns)


def _quality_features() -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": F.col("n_words"),
    }


def _windows(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.when(F.size(words) >= REPEAT_WINDOW, F.transform(starts, build_window))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words in repeated windows, sorting to find duplicates in O(n log n)."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_entries, index + offset).window for offset in (-1, 1)
            )
            return (entry.window == prev_window) | (entry.window == next_window)

        return F.sort_array(F.filter(sorted_entries, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    count = bind(bind(F.sort_array(entries), find_repeated_starts), count_covered_words)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )
