"""Scalar column functions used across the jobs."""

from wavelake.functions.columns import (
    NULL_TOKEN,
    comma_volume,
    decode_payload,
    dot_volume,
    first_slot_day,
    key_field,
    lenient_bigint,
    lenient_float,
    null_token,
    nulls_last_key,
    parse_compact_timestamp,
    parse_usage_hour,
    parse_usage_time,
    record_key,
    strip_quotes,
    sum_slots,
    usage_day,
    volume_add,
    volume_sum,
    wilaya_from_postal,
)

__all__ = [
    "NULL_TOKEN",
    "comma_volume",
    "decode_payload",
    "dot_volume",
    "first_slot_day",
    "key_field",
    "lenient_bigint",
    "lenient_float",
    "null_token",
    "nulls_last_key",
    "parse_compact_timestamp",
    "parse_usage_hour",
    "parse_usage_time",
    "record_key",
    "strip_quotes",
    "sum_slots",
    "usage_day",
    "volume_add",
    "volume_sum",
    "wilaya_from_postal",
]
