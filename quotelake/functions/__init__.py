"""Column functions: every one returns a Spark ``Column`` built from built-in expressions."""

from quotelake.functions.text import key_partition, route_name, split_tokens, strip_ws, valid_name
from quotelake.functions.dates import date_parts, parse_datetime, parse_short_date, year_range
from quotelake.functions.numeric import (
    int_or_zero, is_integer_text, is_number_text, round_half_up, spread_pct, to_stored_pct, to_stored_value,
)
from quotelake.functions.messages import decode_json, encode_json
from quotelake.functions.envelopes import holdings_from_map, holdings_map, pack_quotes, unpack_quotes

__all__ = [
    "key_partition", "route_name", "split_tokens", "strip_ws", "valid_name",
    "date_parts", "parse_datetime", "parse_short_date", "year_range",
    "int_or_zero", "is_integer_text", "is_number_text", "round_half_up", "spread_pct",
    "to_stored_pct", "to_stored_value",
    "decode_json", "encode_json",
    "holdings_from_map", "holdings_map", "pack_quotes", "unpack_quotes",
]
