"""Small synthetic corpora for tests."""

from random import Random

import pyarrow as pa

from tests.support.compare import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "tie break",
    "tie break",
    "Ünï cödé  😀 İSTANBUL \x00 nul\x00\x00 \x1f",
    "echo " * 300,
    "z" * 700,
    "ab" * 200 + "c" + "ab" * 200,
    "\x00" * 300,
    "a line\n\na line\r\n \na line\n",
]
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe".split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        insertion, delete_count = rng.choice([("é", 0), ("", 1), ("x", 1)])
        text = text[:position] + insertion + text[position + delete_count :]
    return text


def generate_overlapping_texts(seed: int = 0, count: int = 60) -> dict[int, str | None]:
    """Generate edge cases, a long text, exact and near duplicates, and a passage shared by a third of the texts."""
    rng = Random(seed)
    passage = generate_text(rng, 40)
    texts = [generate_text(rng, 6000)]
    for i in range(count):
        text = generate_text(rng, rng.randint(5, 90))
        if i % 3 == 0:
            text = f"{text}\n{passage}  {generate_text(rng, rng.randint(0, 30))}"
        elif i % 5 == 0:
            text = apply_random_edits(rng, rng.choice(texts[1:]), rng.choice([0, 1, 3]))
        texts.append(text)
    texts += [
        *EDGE_CASE_TEXTS,
        "echo " * 40,
        f"{passage} {passage}",
        texts[0][9000:12000].upper(),
    ]
    doc_ids = rng.sample(range(-50, 500), len(texts) - 2) + [-(2**63), 2**63 - 1]
    return dict(zip(doc_ids, texts))


def documents(spark, texts: dict[int, str | None], **columns: list):
    base_columns = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
