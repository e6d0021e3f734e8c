"""Column functions shared by the jobs (all built-in Spark expressions)."""

from payerlake.functions.fields import (
    NULL_TOKENS,
    amount_at,
    date_at,
    flag_at,
    is_json_object,
    parse_document,
    text_at,
    text_of,
    whole_at,
)
from payerlake.functions.masks import mask_dob, mask_zip
from payerlake.functions.numeric import percent, ratio_rounded

__all__ = [
    "NULL_TOKENS",
    "amount_at",
    "date_at",
    "flag_at",
    "is_json_object",
    "mask_dob",
    "mask_zip",
    "parse_document",
    "percent",
    "ratio_rounded",
    "text_at",
    "text_of",
    "whole_at",
]
