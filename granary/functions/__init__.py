"""Column functions: hashing, cleansing, reply parsing and label parsing."""

from granary.functions.cleansing import (
    clean_direction,
    clean_identifier,
    flag_long_term,
    split_amount,
    strip_identifier,
)
from granary.functions.hashing import hash_composite_key, hash_diff, hash_key, normalise
from granary.functions.labels import parse_labels
from granary.functions.replies import reply_fields

__all__ = [
    "clean_direction",
    "clean_identifier",
    "flag_long_term",
    "hash_composite_key",
    "hash_diff",
    "hash_key",
    "normalise",
    "parse_labels",
    "reply_fields",
    "split_amount",
    "strip_identifier",
]
