"""Structured Streaming jobs over the quote topic and the valuation topic."""
from quotelake.streaming.valuation_streams import (
    latest_valuations, publish_valuations, store_history, value_portfolios,
)

__all__ = [
           "latest_valuations", "publish_valuations", "store_history", "value_portfolios"]
