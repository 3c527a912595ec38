"""Fixtures that force small inputs through the code paths used for large ones."""

import pytest

from bridgelens.llm import joins


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable broadcasting of materialized results."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
