"""Column expressions used by the cleansing rules (all JVM-side, no UDFs)."""

from tierhouse.functions.cleanse import (
    decode_codes,
    fill_null,
    normalize_aliases,
    null_after,
    parse_int_date,
    repair_amount,
    repair_price,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separator,
    trim_spaces,
    trim_whitespace,
    trimmer,
    usable_int_date,
)
from tierhouse.functions.ordering import order_key

__all__ = [
    "decode_codes", "fill_null", "normalize_aliases", "null_after", "parse_int_date", "repair_amount",
    "repair_price", "split_category_id", "split_product_number", "strip_prefix", "strip_separator",
    "trim_spaces", "trim_whitespace", "trimmer", "usable_int_date", "order_key",
]
