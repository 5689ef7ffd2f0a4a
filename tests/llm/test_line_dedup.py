from random import Random

import pytest
from pyspark.sql import functions as F
from groundswell.llm.line_dedup import dedup_lines
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def generate_near_duplicate_lines(max_words: int) -> dict[int, str | None]:
    rng = Random(3)
    lines = [
        generate_text(rng, rng.choice([1, 2, max_words // 4, max_words]))
        for _ in range(25)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(lines), rng.randrange(4))
            for _ in range(6)
        )
        for _ in range(70)
    ]
    return dict(
        enumerate(
            [
                *texts,
                *(text for text in EDGE_CASE_TEXTS if len(text or "") < 9 * max_words),
            ]
        )
    )


@pytest.mark.parametrize("edits, longest", [(0, 20), (1, 200), (2, 5)])
def test_removes_lines_within_edit_distance_of_earlier_line(spark, edits, longest):
    texts = generate_near_duplicate_lines(longest)
    result = collect_by_id(dedup_lines(documents(spark, texts), edits))
    exact_deduped = plain.remove_near_duplicate_lines(texts, 0)

    def count_lines(text):
        return sum(bool(plain.words(line)) for line in (text or "").split("\n"))

    for doc_id, expected_text in plain.remove_near_duplicate_lines(
        texts, edits
    ).items():
        assert result[doc_id] == {
            "text": expected_text,
            "n_lines": count_lines(texts[doc_id]),
            "n_removed": count_lines(texts[doc_id]) - count_lines(expected_text),
            "n_near": count_lines(exact_deduped[doc_id]) - count_lines(expected_text),
            "document": {"doc_id": doc_id, "text": texts[doc_id]},
        }


def test_detects_insertion_deletion_and_substitution_at_every_position(
    spark, tight_limits
):
    rng, texts = Random(4), []
    for length in (63, 64, 65):
        for pos in range(length):
            for inserted, n_deleted in (("😀", 0), ("", 1), ("#", 1)):
                line = generate_text(rng, 40)[:length]
                texts += [line, line[:pos] + inserted + line[pos + n_deleted :]]
    texts += [texts[0] + "!", None, " "]
    deduplicated_df = dedup_lines(
        documents(spark, dict(enumerate(texts))), keep_emptied=False
    )
    original_ids = range(0, len(texts) - 3, 2)
    assert collect_by_id(deduplicated_df).keys() == {
        *original_ids,
        len(texts) - 2,
        len(texts) - 1,
    }


def test_combined_word_and_character_dedup_matches_brute_force(spark):
    rng = Random(6)
    choices = ["a", "b", "a:b", "long", "a\t b\r"]
    lines = [" ".join(rng.choices(choices, k=rng.randint(1, 9))) for _ in range(200)]

    def is_near_duplicate(line, other):
        words, other_words = line.split(), other.split()
        is_word_match = (
            min(len(words), len(other_words)) >= 5
            and plain.edit_distance(words, other_words) <= 1
        )
        return is_word_match or plain.is_within_edit_distance(line, other, 1)

    result = collect_by_id(
        dedup_lines(documents(spark, dict(enumerate(lines))), word_edit_from=5)
    )
    for doc_id, line in enumerate(lines):
        is_duplicate = any(is_near_duplicate(line, other) for other in lines[:doc_id])
        assert result[doc_id]["n_removed"] == is_duplicate
        assert result[doc_id]["n_near"] == (is_duplicate and line not in lines[:doc_id])


def test_word_and_character_candidates_are_fetched_in_one_scan(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf
    def track_read(text):
        reads.add(1)
        return text

    def count_reads(**options):
        before = reads.value
        dedup_lines(docs, **options)
        return reads.value - before

    texts = {1: "a b c d e\nlong", 2: " a  b\tc d other\r\nlung"}
    docs = documents(spark, texts).withColumn("text", track_read("text"))
    assert count_reads(word_edit_from=5) == count_reads()
    assert collect_by_id(dedup_lines(docs, word_edit_from=5))[2]["n_near"] == 2
