from random import Random

import pytest
from groundswell.llm import decontamination, qgram_filter
from groundswell.llm.decontamination import flag_contamination
from groundswell.llm.qgram_filter import PassageIndex
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_qgram_filter_matches_full_alignment(monkeypatch, error_rate):
    for name, value in {
        "CHUNK_CHARS": 700,
        "MOST_HITS": 300,
        "BANDS_AT_A_TIME": 40,
    }.items():
        monkeypatch.setattr(qgram_filter, name, value)
    rng = Random(8)
    passages = [
        generate_text(rng, 20)[:size] for size in (3, 9, 20, 21, 33, 40, 40)
    ] + ["ab" * 15]
    texts = ["", "ab" * 100, passages[5][:20], passages[5][20:]]
    for passage in passages * 12:
        quote = apply_random_edits(
            rng, passage, int(len(passage) * error_rate) + rng.randint(-1, 1)
        )
        texts.append(
            generate_text(rng, rng.choice([0, 5]))
            + quote
            + generate_text(rng, rng.choice([0, 5]))
        )
    actual = {}
    for match in PassageIndex(passages, error_rate).matches(texts):
        for text, passage, edits in zip(*match):
            actual[text, passage] = min(edits, actual.get((text, passage), edits))
    assert actual == {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := plain.edit_distance(passage, text, anywhere=True))
        <= len(passage) * error_rate
    }


def test_flags_exact_edited_and_partial_quotes_across_blocks(
    spark, monkeypatch, tight_limits
):
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", 12)
    rng = Random(9)
    long_item = generate_text(rng, 50)
    other_item = generate_text(rng, 50)
    short_item = generate_text(rng, 7)
    items = [
        (1, long_item),
        (1, long_item),
        (2, long_item),
        (None, other_item),
        (4, short_item),
        (5, "ba"),
        (6, None),
    ]
    quotes = {
        101: long_item,
        102: long_item.upper().replace(" ", " \n"),
        103: apply_random_edits(rng, long_item, 12),
        104: other_item[60:190],
        105: short_item,
        106: long_item[:40],
        107: " ".join(reversed(long_item.split())),
    }
    texts = {
        n: f"{generate_text(rng, 99)} {quote} {generate_text(rng, 9)}"
        for n, quote in quotes.items()
    }
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    flags = collect_by_id(
        flag_contamination(
            documents(spark, texts | dict(enumerate(EDGE_CASE_TEXTS))), benchmark_df
        )
    )
    leaks = {
        n: [leak["item_id"] for leak in row["leaks"]]
        for n, row in flags.items()
        if row["leaks"]
    }
    assert leaks == {101: [1, 2], 102: [1, 2], 103: [1, 2], 104: [None], 105: [4]}
    assert {n for n, row in flags.items() if row["contaminated"]} == leaks.keys()
    assert flags[102]["leaks"][0] == {"item_id": 1, "edits": 0, "coverage": 1.0}
    assert flags[104]["leaks"][0]["coverage"] < 0.5


def get_contaminated_ids(spark, docs, item):
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    flags = collect_by_id(flag_contamination(docs, benchmark_df))
    return {doc_id for doc_id, row in flags.items() if row["contaminated"]}


def test_flags_excerpts_at_every_offset(spark):
    item = generate_text(Random(10), 50)
    quotes = [
        item[i : i + size] for size in (50, 65, 80) for i in range(len(item) - size + 1)
    ]
    # Synthetic corruption that exceeds the edit threshold for 50 characters, but not for these 80.
    quotes.append(f"{item[17:53]}{'#' * 8}{item[61:97]}")
    texts = {n: f"0123456789{quote}9876543210" for n, quote in enumerate(quotes)}
    assert (
        get_contaminated_ids(spark, documents(spark, texts | {-1: item[20:64]}), item)
        == texts.keys()
    )


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_qgram_filter_finds_passages_of_any_offset_and_length(monkeypatch, error_rate):
    for name, value in {
        "CHUNK_CHARS": 150,
        "MOST_HITS": 100,
        "BANDS_AT_A_TIME": 20,
    }.items():
        monkeypatch.setattr(qgram_filter, name, value)
    rng, min_length = Random(12), 12
    items = [generate_text(rng, 20)[:size] for size in (8, 12, 17, 36)] + ["ab" * 8]
    texts = ["", "ab" * 12]
    for item in items * 4:
        quote = apply_random_edits(rng, item[rng.randrange(5) :], rng.randrange(5))
        texts.append(
            generate_text(rng, rng.randrange(2)) + quote + generate_text(rng, 1)
        )
    actual, expected = {}, {}
    for match in PassageIndex(items, error_rate, min_length).matches(texts):
        for text, passage, edits in zip(*match):
            actual[text, passage] = min(edits, actual.get((text, passage), edits))
    suffixes = [
        item[i:] for item in items for i in range(max(len(item) - min_length, 0) + 1)
    ]
    for text_idx, text in enumerate(texts):
        for passage_idx, suffix in enumerate(suffixes):
            for size in range(
                min(min_length, len(suffix)), min(2 * min_length - 1, len(suffix)) + 1
            ):
                edits = plain.edit_distance(suffix[:size], text, anywhere=True)
                if edits <= size * error_rate:
                    expected.setdefault((text_idx, passage_idx), edits)
    assert expected and actual == expected
