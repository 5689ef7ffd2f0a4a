"""A smoothed word unigram model, used as the baseline for evaluating other models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.llm.documents import stored, select_texts
from groundswell.llm.texts import Texts
from groundswell.llm.token_tables import count_tokens, sum_over_tokens

_END_TOKEN = 0


def score_with_unigrams(
    docs: DataFrame, is_training: Column, smoothing: float = 0.5
) -> DataFrame:
    """Score every document with a unigram model trained on the rows matching `is_training`.

    Each text is tokenized into ASCII-lowercased words plus one end token; words are identified by
    a 64-bit hash. Given N training tokens and vocabulary size V, a token seen c times has
    probability `(c + smoothing) / (N + smoothing * (V + 1))`.

    Returns `doc_id`, `n_tokens`, `n_known` (seen in training), `train_tokens` (N) and `score`, the
    log10 probability of the text. A null or empty text contains only the end token. With no
    training texts, every score is 0. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    texts = select_texts(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    counts = stored(count_tokens(texts, _tokenize, "is_training"))
    freq = F.col("marked")
    num_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum(freq)), F.count_if(freq > 0)
    ).first()
    value_cols = {
        "score": F.log10(
            (freq + smoothing) / (num_tokens + smoothing * (vocab_size + 1))
        ),
        "n_known": (freq > 0).cast("double"),
    }
    sums = sum_over_tokens(
        texts, _tokenize, counts.withColumns(value_cols), list(value_cols)
    )
    train_tokens = F.lit(num_tokens).cast("long").alias("train_tokens")
    return sums.select(
        "doc_id", "n_tokens", F.col("n_known").cast("long"), train_tokens, "score"
    )


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(column).lowered().words()
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))
