"""Column functions: built-in Spark expressions for envelopes, payloads, integers, tokens and times."""

from flatlog.functions.envelope import DELIMITER, envelope_parts, is_kept, split_envelope_columns
from flatlog.functions.payload import JSON_OPTIONS, payload_is_object
from flatlog.functions.event_time import event_time

__all__ = [
    "DELIMITER",
    "envelope_parts",
    "is_kept",
    "split_envelope_columns",
    "JSON_OPTIONS",
    "payload_is_object",
    "event_time",
]
