"""Extract the main text of web pages by classifying their blocks with a decision tree.

Features are the word count and link density of a block and its neighbours (Kohlschütter,
Fankhauser and Nejdl, "Boilerplate Detection Using Shallow Text Features", 2010), plus hints from
the surrounding markup. Only HTML parsing runs in Python. Feature extraction, prediction and text
concatenation are Spark expressions within each page's row, so they require no shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from groundswell.llm.decision_tree import Tree, predict_with_tree, fit_tree
from groundswell.llm.documents import deduplicate_by_key
from groundswell.llm.html_blocks import text_blocks
from groundswell.llm.texts import slice_batches

_BLOCK_FIELDS = {
    "text": pa.string(),
    "words": pa.int32(),
    "link_words": pa.int32(),
    "is_heading": pa.bool_(),
    "markup": pa.int32(),
    "in_body": pa.bool_(),
}


def train_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_samples_leaf: int = 8,
) -> Tree:
    """Train a block classifier on each page's `html` and `main_text` (one line per content block).

    The tree is fitted on at most `max_blocks` blocks. With no training data, it keeps every block.
    """
    pages = _parse_html_blocks(
        labelled_pages.select("html", F.split("main_text", "\n").alias("lines"))
    )

    def build_example(block: Column, index: Column) -> Column:
        return F.struct(
            F.xxhash64(block.text, index).alias("draw"),
            F.coalesce(F.array_contains("lines", block.text), F.lit(False)).alias(
                "label"
            ),
            *(
                value.cast("double").alias(name)
                for name, value in _block_features(index).items()
            ),
        )

    examples = pages.select(F.inline(F.transform("blocks", build_example)))
    sample_pdf = (
        examples.orderBy(*examples.columns).limit(max_blocks).toArrow().to_pandas()
    )
    features = sample_pdf.drop(columns=["draw", "label"])
    return fit_tree(
        features, sample_pdf["label"].to_numpy(bool), max_depth, min_samples_leaf
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Extract the blocks of each page (`page_id`, `url`, `html`) that `tree` classifies as content.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Scripts, styles and hidden elements are ignored. Unclosed tags and duplicate
    closing tags are handled much as in a browser.

    Returns `page_id`, `url`, `text`, `n_blocks` and `n_kept_blocks`. Pages with null HTML or no
    content yield empty text, and null URLs are preserved. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the row with the greatest `html` value.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    content_blocks = F.filter(
        "blocks", lambda _, index: predict_with_tree(tree, _block_features(index))
    )
    classified_pages = _parse_html_blocks(pages).withColumn("kept", content_blocks)
    return classified_pages.select(
        "page_id",
        "url",
        F.array_join("kept.text", "\n").alias("text"),
        F.size("blocks").alias("n_blocks"),
        F.size("kept").alias("n_kept_blocks"),
    )


def _parse_html_blocks(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with an array of parsed `blocks`."""
    blocks_type = pa.list_(pa.struct(_BLOCK_FIELDS))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            blocks = pa.array(
                list(map(text_blocks, batch["html"].to_pylist())), blocks_type
            )
            yield batch.drop_columns("html").append_column("blocks", blocks)

    schema = StructType(
        [
            *pages.drop("html").schema,
            StructField("blocks", from_arrow_type(blocks_type)),
        ]
    )
    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    return pages.withColumn("html", html).mapInArrow(parse_batches, schema)


def _block_features(index: Column) -> dict[str, Column]:
    """Build the feature columns for `blocks[index]`. Features of a missing neighbour are zero."""
    block = F.get("blocks", index)
    features = {
        "markup": block.markup,
        "in_body": block.in_body.cast("int"),
        "is_heading": block.is_heading.cast("int"),
    }
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        neighbour = F.get("blocks", index + offset)
        features[f"{prefix}words"] = F.zeroifnull(neighbour.words)
        features[f"{prefix}link_density"] = F.zeroifnull(
            neighbour.link_words / neighbour.words
        )
    return features
