"""Tests for fetching quote documents. The provider is stubbed with files, so no network access is needed."""

import pytest
from candlemill.schemas import WATCHLIST
from candlemill.sources.provider import QuoteProvider


def test_url_is_validated_and_hidden_from_repr():
    # This is a dummy API key.
    assert "not-a-real-key" not in repr(
        QuoteProvider("https://quotes.invalid/{symbol}?key=not-a-real-key")
    )
    with pytest.raises(ValueError, match="symbol"):
        QuoteProvider("https://quotes.invalid/")
