"""Column expressions: parsing, normalising, keys and bins."""

from marquee.functions.bins import (
    BUDGET_BAND_EDGES,
    GROSS_BAND_EDGES,
    REPORT_BAND_EDGES,
    RUNTIME_EDGES,
    bin_left_closed,
    bin_right_closed,
    flag,
)
from marquee.functions.dates import (
    DETAIL_DATE,
    LEDGER_DATE,
    iso_text,
    parse_date,
    weekday_flag,
)
from marquee.functions.text import (
    asset_key,
    clean_elements,
    clean_list,
    combination_key,
    fold_accents,
    id_from_url,
    is_missing_list,
    is_missing_text,
    known_money,
    leading_int,
    multi_valued_flag,
    null_if_missing,
    parse_amount,
    parse_currency,
    parse_decimal,
    plain_int,
    recode,
    remove_elements,
    split_list,
    strip_blanks,
    whole_money,
)

__all__ = [
    "BUDGET_BAND_EDGES", "GROSS_BAND_EDGES", "REPORT_BAND_EDGES", "RUNTIME_EDGES",
    "bin_left_closed", "bin_right_closed", "flag",
    "DETAIL_DATE", "LEDGER_DATE", "iso_text", "parse_date", "weekday_flag",
    "asset_key", "clean_elements", "clean_list", "combination_key", "fold_accents",
    "id_from_url", "is_missing_list", "is_missing_text", "known_money", "leading_int",
    "multi_valued_flag", "null_if_missing", "parse_amount", "parse_currency", "parse_decimal",
    "plain_int", "recode", "remove_elements", "split_list", "strip_blanks", "whole_money",
]
