"""Client for the quote provider, an HTTP API that returns one JSON document per symbol."""

import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.schemas import TEXT, TIMESTAMP, columns

SYMBOL_PLACEHOLDER = "{symbol}"

_RESPONSE_SCHEMA = columns(symbol=TEXT, fetched_at=TIMESTAMP, payload=TEXT)


@dataclass(frozen=True)
class QuoteProvider:
    """Rate-limited quote client. `url` must contain `{symbol}` and is omitted from the repr as it may hold an API key.

    `connections` tasks send requests concurrently and share the `requests_per_minute` rate limit.
    """

    url: str = field(repr=False)
    requests_per_minute: float = 5
    connections: int = 1
    timeout_seconds: float = 30

    def __post_init__(self) -> None:
        if SYMBOL_PLACEHOLDER not in self.url:
            raise ValueError(
                f"the provider's address must contain {SYMBOL_PLACEHOLDER}"
            )

    def fetch(self, watchlist_df: DataFrame) -> DataFrame:
        """Fetch one quote payload per distinct `symbol`. Every action repeats the requests, so materialize the result first."""
        symbols_df = watchlist_df.select("symbol").where("symbol != ''").distinct()
        responses_df = symbols_df.repartition(self.connections).mapInArrow(
            self._ask_in_turn, _RESPONSE_SCHEMA
        )
        return responses_df.select(
            xxhash64("symbol", "fetched_at").alias("fetch_id"), "*"
        )

    def _ask_in_turn(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_RESPONSE_SCHEMA)
        next_request_time = time.monotonic()
        for symbol in (
            symbol for batch in batches for symbol in batch["symbol"].to_pylist()
        ):
            time.sleep(max(0.0, next_request_time - time.monotonic()))
            record = {"symbol": symbol, "fetched_at": datetime.now(timezone.utc)}
            next_request_time = (
                time.monotonic() + 60 * self.connections / self.requests_per_minute
            )
            yield pa.RecordBatch.from_pylist(
                [record | {"payload": self._ask(symbol)}], schema
            )

    def _ask(self, symbol: str) -> str | None:
        """Return the response body, even for HTTP errors, or None on a transport failure, so other symbols are still fetched."""
        try:
            try:
                response = urlopen(
                    self.url.replace(SYMBOL_PLACEHOLDER, quote(symbol, safe="")),
                    timeout=self.timeout_seconds,
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None
