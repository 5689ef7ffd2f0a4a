"""Queries that run the corpus operators on stored tables with production settings.

`data_dir` contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.llm.decontamination import flag_contamination
from groundswell.llm.documents import load, load_texts
from groundswell.llm.html_extraction import extract_main_text, train_block_tree
from groundswell.llm.labelled_pages import generate_labelled_pages
from groundswell.llm.line_dedup import dedup_lines
from groundswell.llm.mixing import plan_mix, prose_quality, cyclic_weights
from groundswell.llm.ppm import score_with_ppm
from groundswell.llm.quality import evaluate_quality, train_quality_rules
from groundswell.llm.simhash import cluster_near_duplicates
from groundswell.llm.substring_dedup import dedup_substrings
from groundswell.llm.suffix_dedup import dedup_by_suffix_array
from groundswell.llm.unigram import score_with_unigrams

SOURCE_WEIGHTS = (5, 2, 1)
# In shorter lines, a one-word edit changes the meaning too much to count as a near-duplicate.
MIN_WORDS_FOR_WORD_EDIT = 5


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and unigram log10 probabilities, holding out 20% from training."""
    docs = load_texts(spark, data_dir)
    held_out = _in_fold(1, of=5)
    baseline = score_with_unigrams(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(score_with_ppm(docs, ~held_out), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        (F.col("bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules trained on the labels."""
    docs = load_texts(spark, data_dir)
    return evaluate_quality(
        docs, train_quality_rules(docs, load(spark, data_dir, "labels"))
    )


def substring_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return counts and output text digests."""
    deduped = dedup_substrings(load_texts(spark, data_dir), window_words=13)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes; return counts and output text digests."""
    return dedup_by_suffix_array(load_texts(spark, data_dir), least_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one character or word edit of an earlier line."""
    docs = load_texts(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs, most_edits=1, word_edit_from=MIN_WORDS_FOR_WORD_EDIT).drop(
        "document"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights 5, 2, 1 assigned round-robin."""
    plan = plan_mix(
        load_texts(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS), prose_quality()
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching items."""
    return flag_contamination(
        load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    tree = train_block_tree(generate_labelled_pages(spark))
    texts = extract_main_text(load_texts(spark, data_dir, "pages"), tree)
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its cluster at Hamming distance 4."""
    docs = load_texts(spark, data_dir)
    clusters = cluster_near_duplicates(docs, shingle_words=4, most_differing_bits=4)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
