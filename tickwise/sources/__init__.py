"""Typed readers, cleaning, validation, ingest and the merged bar store."""

from tickwise.sources.bars import (
    clean_prices,
    dedupe_series,
    lookback_bars,
    read_bars,
    read_exchanges,
    read_instruments,
    read_requests,
    require_rows,
    series_bars,
    table_path,
)
from tickwise.sources.schemas import BAR_SCHEMA, EXCHANGE_SCHEMA, INSTRUMENT_SCHEMA, REQUEST_SCHEMA

__all__ = [
    "BAR_SCHEMA", "EXCHANGE_SCHEMA", "INSTRUMENT_SCHEMA", "REQUEST_SCHEMA",
    "clean_prices", "dedupe_series", "lookback_bars", "read_bars", "read_exchanges", "read_instruments",
    "read_requests", "require_rows", "series_bars", "table_path",
]
