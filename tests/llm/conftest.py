import pytest

from sealbook.llm import documents
from tests.building import MULTI_PARTITION_SETTINGS


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcasts and use multiple partitions to exercise the large-data code paths."""
    configure(MULTI_PARTITION_SETTINGS)
    monkeypatch.setattr(documents, "BROADCAST_BYTES", -1)
