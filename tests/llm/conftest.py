"""Fixture for the sample corpus."""

import pytest


@pytest.fixture(scope="session")
def corpus(fleet) -> str:
    """Return the directory of the sample text tables, which is shared with the sample fleet."""
    return fleet
