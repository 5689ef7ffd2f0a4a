import pytest

from groundswell.llm import texts as flat_texts
from groundswell.operators import skew
from tests.llm.corpora import documents, generate_overlapping_texts


@pytest.fixture(scope="session")
def texts():
    return generate_overlapping_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return documents(spark, texts).cache()


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower the thresholds to split task input into many chunks, disable broadcasts and salt hot keys."""
    monkeypatch.setattr(flat_texts, "PIECE_BYTES", 2000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
