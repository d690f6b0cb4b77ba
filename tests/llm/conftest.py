"""Fixtures for the corpus operators."""

import pytest

from casemart.llm.queries import TOKENIZER_FILE
from casemart.llm.tokens import read_tokenizer
from casemart.operators import skew
from tests.support.plans import as_if_large


@pytest.fixture(params=["small", "large"])
def either_size(request, spark, monkeypatch):
    """Run a test with defaults, then with broadcasts disabled and a low hot-key threshold."""
    if request.param == "small":
        yield
        return
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return read_tokenizer(TOKENIZER_FILE)
