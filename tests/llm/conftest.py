"""Shared fixtures for the corpus operator tests."""

import pytest

from pagemill.llm.documents import BROADCAST_ROWS_CONF
from tests.conftest import SKEW_CONFIG


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths on small tables: salting, many batches, no broadcast."""
    for key, value in (SKEW_CONFIG | {BROADCAST_ROWS_CONF: "-1"}).items():
        configure(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
