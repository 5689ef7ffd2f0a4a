"""Remove exact and near-duplicate lines from a corpus using a deletion-neighbourhood join.

Two strings within k edits become equal when at most k characters are deleted from each. These
deletion variants are hashed into join keys, and candidate pairs are verified by edit distance.

A variant can only match if another line has the same text on both sides of the deletion. For a
single edit, this is checked before variants are generated: first on the halves of each line, then
on progressively shorter segments. This pruning has no false negatives and reduces the cost for a
line of n characters from O(n^2) to O(n log n). Candidates for single-word edits are pruned in the
same way, using word tokens.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.llm.documents import (
    WORD_PATTERN,
    bind,
    join_with_auto_broadcast,
    deduplicate_by_key,
    stored,
    pack_documents,
)
from groundswell.operators.decoding import add_optimizer_barrier
from groundswell.operators.skew import skew_aware_join

# Each round splits a segment into at most `FAN_OUT` parts, until no width exceeds `SEGMENT_UNITS`.
SEGMENT_UNITS = 32
FAN_OUT = 16

_LINE_KEYS = ("doc_id", "line_no")


@dataclass(frozen=True)
class _LineTokenizer:
    """Column functions for treating a line as a sequence of character or word tokens.

    `least` is the minimum token count for a line to be matched. `plain` normalizes the line to a
    single string, from which `count` computes the token count and `ends` extracts the first and
    last n tokens. This is much cheaper than tokenizing the line.
    """

    name: str
    least: int
    of: Callable[[Column], Column]
    size: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    plain: Callable[[Column], Column]
    count: Callable[[Column], Column]
    ends: Callable[[Column, Column, Column], tuple[Column, Column]]

    def first(self, tokens: Column, count: Column) -> Column:
        return F.concat_ws(" ", self.cut(tokens, F.lit(1), count))

    def last(self, tokens: Column, count: Column) -> Column:
        return F.concat_ws(" ", self.cut(tokens, self.size(tokens) - count + 1, count))


def _prefix_and_suffix_chars(
    line: Column, size: Column, count: Column
) -> tuple[Column, Column]:
    return F.substr(line, F.lit(1), count), F.substr(line, size - count + 1, count)


_CHAR_TOKENIZER = _LineTokenizer(
    "chars",
    0,
    lambda line: line,
    F.length,
    F.substr,
    lambda line: line,
    F.length,
    _prefix_and_suffix_chars,
)


def _words(min_words: int) -> _LineTokenizer:
    def normalize_whitespace(line: Column) -> Column:
        for char in "\t\v\f\r":
            line = F.replace(line, F.lit(char), F.lit(" "))
        return F.trim(F.regexp_replace(line, "  +", " "))

    def split_words(line: Column) -> Column:
        return F.split(normalize_whitespace(line), " ")

    def count_words(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1

    def get_prefix_and_suffix(
        text: Column, _: Column, count: Column
    ) -> tuple[Column, Column]:
        return tuple(
            F.call_function("substring_index", text, F.lit(" "), n)
            for n in (count, -count)
        )

    return _LineTokenizer(
        "words",
        min_words,
        split_words,
        F.array_size,
        F.slice,
        normalize_whitespace,
        count_words,
        get_prefix_and_suffix,
    )


def dedup_lines(
    docs: DataFrame,
    most_edits: int = 1,
    keep_emptied: bool = True,
    word_edit_from: int | None = None,
) -> DataFrame:
    """Remove each line within `most_edits` character edits of an earlier line in the corpus.

    If `word_edit_from` is set, also remove lines that differ from an earlier line by one
    substituted, inserted or deleted word of any length, where both have at least that many words.

    Lines are split on `\\n` and ordered by `doc_id`, then line number. Matching runs against the
    input, so a line is removed even if its match is also removed. Blank lines are always kept.
    With two or more edits, all `length ** most_edits` variants of a line are generated, which is
    only practical for short lines. If `keep_emptied` is false, documents that lose all their
    non-blank lines are dropped.

    Returns `doc_id`, the remaining `text`, `n_lines` (non-blank input lines), `n_removed`, `n_near`
    (removed as near rather than exact duplicates) and `document`, the input row as a struct. Null
    text stays null. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    lines = docs.select(
        F.col("doc_id").cast("long"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    word_tokenizers = [] if word_edit_from is None else [_words(word_edit_from)]
    tokenizers = (
        [_CHAR_TOKENIZER, *word_tokenizers] if most_edits == 1 else word_tokenizers
    )
    first_occurrences = stored(
        _find_first_occurrences(lines.filter(_has_word(F.col("line"))), tokenizers)
    )
    candidates = (
        stored(_find_candidate_lines(lines, first_occurrences, tokenizers))
        if tokenizers
        else None
    )
    near_duplicates = [
        _find_word_edit_duplicates(
            _find_candidate_segments(candidates, tokenizer), tokenizer
        )
        for tokenizer in word_tokenizers
    ]
    if most_edits == 1:
        near_duplicates.append(
            _find_char_edit_duplicates(
                _find_candidate_segments(candidates, _CHAR_TOKENIZER), most_edits
            )
        )
    elif most_edits > 1:
        near_duplicates.append(
            _find_char_edit_duplicates(
                _build_whole_line_segments(lines, first_occurrences), most_edits
            )
        )
    line_flags = first_occurrences.select(*_LINE_KEYS, F.lit(False).alias("is_near"))
    if near_duplicates:
        line_flags = line_flags.union(
            reduce(DataFrame.union, near_duplicates)
            .distinct()
            .select(*_LINE_KEYS, F.lit(True))
        )
    line_nos = F.collect_list("line_no")
    near_line_no = F.when(F.col("is_near"), F.col("line_no"))
    kept_lines_by_doc = line_flags.groupBy("doc_id").agg(
        F.array_except(line_nos, F.collect_list(near_line_no)).alias("kept"),
        F.count(near_line_no).alias("n_near"),
    )
    annotated_docs = join_with_auto_broadcast(
        pack_documents(docs), kept_lines_by_doc, "left"
    )
    if not keep_emptied:
        had_lines = F.coalesce(F.col("document.text").rlike(WORD_PATTERN), F.lit(False))
        annotated_docs = annotated_docs.filter((F.array_size("kept") > 0) | ~had_lines)
    return _remove_duplicate_lines(annotated_docs)


def _digest(*parts: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _has_word(line: Column) -> Column:
    """Check if a line is non-blank. Most lines start with a word, which skips the regex search."""
    return (line >= "!") | line.rlike(WORD_PATTERN)


def _find_first_occurrences(
    lines: DataFrame, tokenizers: Sequence[_LineTokenizer]
) -> DataFrame:
    """Return each distinct line's first position and blocking keys, without shuffling the text."""
    for tokenizer in tokenizers:
        normalized = lines.withColumn("plain", tokenizer.plain(F.col("line")))
        normalized = normalized.withColumn("size", tokenizer.count(F.col("plain")))
        lines = normalized.select(
            *lines.columns, _half_blocking_keys(tokenizer).alias(tokenizer.name)
        )
    occurrence = F.struct(*_LINE_KEYS, *(tokenizer.name for tokenizer in tokenizers))
    hashed_lines = lines.select(
        _digest("line").alias("digest"), occurrence.alias("copy")
    )
    return (
        hashed_lines.groupBy("digest")
        .agg(F.min("copy").alias("first"))
        .select("first.*")
    )


def _half_blocking_keys(tokenizer: _LineTokenizer) -> Column:
    """Build blocking keys by hashing the first and last half of a line.

    Two lines within one edit share their first or last half, measured on the shorter line. Each
    line therefore gets two `keys` for its own `size` and two for a match one token shorter.
    """
    text, size = F.col("plain"), F.col("size")
    keys = (
        F.xxhash64(F.lit(tokenizer.name), width, F.lit(side), half)
        for width in (size, size - 1)
        for side, half in enumerate(tokenizer.ends(text, size, F.shiftright(width, 1)))
    )
    return F.struct(size, F.array(*keys).alias("keys"))


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs more than once. `df` is read twice, so materialize it first."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return skew_aware_join(df, duplicate_keys, [key], "doc_id", "left_semi")


def _build_whole_line_segments(
    lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    distinct_lines = join_with_auto_broadcast(
        lines, first_occurrences.select(*_LINE_KEYS), "left_semi", _LINE_KEYS
    )
    return distinct_lines.select(
        *_LINE_KEYS, F.lit(b"").alias("context"), F.col("line").alias("stretch")
    )


def _find_candidate_lines(
    lines: DataFrame, first_occurrences: DataFrame, tokenizers: Sequence[_LineTokenizer]
) -> DataFrame:
    """Fetch each `line` that shares a blocking key with another, in one pass over the texts.

    For each tokenizer, adds the minimum and maximum width of the shared keys, or nulls if none.
    """

    def find_key_matches(tokenizer: _LineTokenizer) -> DataFrame:
        keys = F.posexplode(f"{tokenizer.name}.keys").alias("key_no", "half")
        width = F.col("size") - F.shiftright("key_no", 1)
        halves = first_occurrences.select(
            *_LINE_KEYS, f"{tokenizer.name}.size", keys
        ).filter(width >= tokenizer.least)
        return _filter_duplicate_keys(halves, "half").select(
            *_LINE_KEYS, width.alias(tokenizer.name)
        )

    bound_aggs = {"least": F.min, "most": F.max}
    width_bounds = (
        agg(tokenizer.name).alias(f"{tokenizer.name}_{bound}")
        for tokenizer in tokenizers
        for bound, agg in bound_aggs.items()
    )
    matches = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(find_key_matches, tokenizers),
    )
    return join_with_auto_broadcast(
        lines, matches.groupBy(*_LINE_KEYS).agg(*width_bounds), "inner", _LINE_KEYS
    )


def _find_candidate_segments(
    candidates: DataFrame, tokenizer: _LineTokenizer
) -> DataFrame:
    """Find each short segment (`stretch`) whose surrounding text matches that of another line.

    `context` is a SHA-256 digest of the surrounding text, so the edit distance between lines with
    the same context equals the edit distance between their segments.
    """
    min_width, max_width = (
        F.col(f"{tokenizer.name}_{bound}") for bound in ("least", "most")
    )
    context = _digest(F.col("width").cast("string")).alias("context")
    lines_by_width = candidates.withColumn(
        "width", F.explode(F.sequence(min_width, max_width))
    )
    segments = lines_by_width.select(
        *_LINE_KEYS, context, "width", tokenizer.of(F.col("line")).alias("stretch")
    )
    segments = add_optimizer_barrier(segments, "stretch")
    max_segment_width = candidates.agg(F.max(max_width)).first()[0] or 0
    while max_segment_width > SEGMENT_UNITS:
        segments = _filter_duplicate_keys(
            stored(_split_segments(segments, tokenizer)), "context"
        )
        max_segment_width = math.ceil(max_segment_width / FAN_OUT)
    return segments


def _split_segments(segments: DataFrame, tokenizer: _LineTokenizer) -> DataFrame:
    """Split segments by `width`. If a segment has one extra token, so does each of its parts."""
    width, segment = F.col("width"), F.col("stretch")
    n_parts = F.least(
        F.greatest(F.ceil(width / SEGMENT_UNITS), F.lit(1)), F.lit(FAN_OUT)
    )
    exploded = segments.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    start, end = (
        F.floor((F.col("part") + offset) * width / n_parts).cast("int")
        for offset in (0, 1)
    )
    surrounding_text = F.concat_ws(
        "\n",
        start,
        tokenizer.first(segment, start),
        tokenizer.last(segment, width - end),
    )
    subsegment = tokenizer.cut(
        segment, start + 1, tokenizer.size(segment) - width + end - start
    )
    return exploded.select(
        *_LINE_KEYS,
        _digest("context", surrounding_text.cast("binary")).alias("context"),
        (end - start).alias("width"),
        subsegment.alias("stretch"),
    )


def _generate_deletion_variants(segments: DataFrame, most_edits: int) -> DataFrame:
    """Return each deletion variant's join `key`, `deleted` positions and source segment (`own`)."""
    source = F.struct(F.struct(*_LINE_KEYS).alias("place"), "context", "stretch").alias(
        "own"
    )
    no_deletions = F.array().cast("array<int>").alias("deleted")
    levels = [segments.select(source, F.col("stretch").alias("variant"), no_deletions)]
    for _ in range(most_edits):
        first_pos = F.coalesce(F.array_max("deleted"), F.lit(1))
        last_pos = F.length("variant")
        exploded = (
            levels[-1]
            .filter(first_pos <= last_pos)
            .withColumn("at", F.explode(F.sequence(first_pos, last_pos)))
        )
        variant = F.overlay("variant", F.lit(""), F.col("at"), 1).alias("variant")
        deleted = F.array_append("deleted", F.col("at")).alias("deleted")
        levels.append(exploded.select("own", variant, deleted))
    key = F.xxhash64("own.context", "variant").alias("key")
    return reduce(DataFrame.union, levels).select(key, "deleted", "own")


def _find_char_edit_duplicates(segments: DataFrame, most_edits: int) -> DataFrame:
    """Return `doc_id` and `line_no` of lines within `most_edits` edits of an earlier line.

    Lines that produce the same variant by deleting the same positions match any other line with
    the same edits. Only the earliest is used as the group's representative, which avoids a
    quadratic number of pairs in large groups.
    """
    variants = _generate_deletion_variants(stored(segments), most_edits)
    representatives = (
        variants.groupBy("key", "deleted")
        .agg(F.min("own").alias("other"))
        .drop("deleted")
    )
    is_near_duplicate = (
        (F.col("other.place") < F.col("own.place"))
        & (F.col("other.context") == F.col("own.context"))
        & (F.levenshtein("other.stretch", "own.stretch") <= most_edits)
    )
    pairs = variants.join(representatives.hint("merge"), "key")
    return pairs.filter(is_near_duplicate).select("own.place.*")


def _find_word_edit_duplicates(
    segments: DataFrame, tokenizer: _LineTokenizer
) -> DataFrame:
    """Return `doc_id` and `line_no` of lines within one word edit of an earlier line."""
    segment, gap_start = F.col("stretch"), F.col("at")
    suffix_length = tokenizer.size(segment) - gap_start - F.col("gap")
    gaps = (
        segments.withColumn(
            "at", F.explode(F.sequence(F.lit(0), tokenizer.size(segment)))
        )
        .withColumn(
            "gap",
            F.explode(F.sequence(tokenizer.size(segment) - F.col("width"), F.lit(1))),
        )
        .filter(suffix_length >= 0)
    )
    surrounding_text = F.concat_ws(
        "\n",
        tokenizer.first(segment, gap_start),
        tokenizer.last(segment, suffix_length),
    )
    key = _digest("context", surrounding_text.cast("binary")).alias("key")
    variants = stored(gaps.select(key, *_LINE_KEYS))
    occurrence_bounds = variants.groupBy("key").agg(
        F.min(F.struct(*_LINE_KEYS)).alias("first"),
        F.max(F.struct(*_LINE_KEYS)).alias("last"),
    )
    pairs = skew_aware_join(
        variants,
        occurrence_bounds.filter("first < last").drop("last"),
        ["key"],
        "doc_id",
    )
    return pairs.filter(F.col("first") < F.struct(*_LINE_KEYS)).select(*_LINE_KEYS)


def _remove_duplicate_lines(docs: DataFrame) -> DataFrame:
    kept_line_nos = F.coalesce("kept", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        def build_result(blank_line_nos: Column) -> Column:
            output_lines = F.transform(
                F.sort_array(F.concat(kept_line_nos, blank_line_nos)),
                lambda line_no: F.get(lines, line_no),
            )
            n_non_blank = (F.array_size(lines) - F.array_size(blank_line_nos)).cast(
                "long"
            )
            return F.struct(
                F.array_join(output_lines, "\n").alias("text"),
                n_non_blank.alias("n_lines"),
            )

        line_nos_if_blank = F.transform(
            lines, lambda line, line_no: F.when(~line.rlike(WORD_PATTERN), line_no)
        )
        return bind(F.array_compact(line_nos_if_blank), build_result)

    n_lines = F.zeroifnull("new.n_lines")
    return docs.withColumn(
        "new", bind(F.split("document.text", "\n"), rebuild_text)
    ).select(
        "doc_id",
        "new.text",
        n_lines.alias("n_lines"),
        (n_lines - F.size(kept_line_nos)).alias("n_removed"),
        F.zeroifnull("n_near").alias("n_near"),
        "document",
    )
