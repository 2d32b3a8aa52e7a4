"""Column expressions for cleaning collected text.

Every function takes and returns a ``Column`` so that the work stays inside
Spark's generated code; nothing here runs Python per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "missing" found in collected text, besides null and blank text.
MISSING_TEXT = ("N/A",)

# White space including the no-break space that HTML tables use for empty cells.
_EDGE_BLANKS = r"^[\s\u00A0]+|[\s\u00A0]+$"
_ALL_BLANKS = r"[\s\u00A0]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Trim white space, no-break spaces included, from both ends."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def is_missing_text(c: Column | str, sentinels: Iterable[str] = MISSING_TEXT) -> Column:
    """True when text is null, blank, or one of the missing-value spellings."""
    c = _col(c)
    stripped = strip_blanks(c)
    return c.isNull() | (stripped == "") | stripped.isin(list(sentinels))


def null_if_missing(c: Column | str, sentinels: Iterable[str] = MISSING_TEXT) -> Column:
    """The text itself, or null when it is a missing-value spelling."""
    c = _col(c)
    return F.when(~is_missing_text(c, sentinels), c)


def clean_list(c: Column | str, sentinels: Iterable[str] = MISSING_TEXT) -> Column:
    """A list holding any null, blank or sentinel element becomes null as a whole.

    An empty list stays empty; a null list stays null.
    """
    c = _col(c)
    sent = list(sentinels)
    bad = F.exists(c, lambda x: x.isNull() | (strip_blanks(x) == "") | x.isin(sent))
    return F.when(c.isNotNull() & ~bad, c)


def is_missing_list(c: Column | str, sentinels: Iterable[str] = MISSING_TEXT) -> Column:
    """True for a null list, an empty list, or one holding a missing element."""
    c = _col(c)
    cleaned = clean_list(c, sentinels)
    return cleaned.isNull() | (F.size(cleaned) == 0)


def clean_elements(c: Column | str, sentinels: Iterable[str] = MISSING_TEXT) -> Column:
    """Distinct elements of a list that are not null, blank or a sentinel."""
    sent = list(sentinels)
    kept = F.filter(_col(c), lambda x: x.isNotNull() & (strip_blanks(x) != "") & ~x.isin(sent))
    return F.array_distinct(kept)


def remove_elements(c: Column | str, values: Iterable[str]) -> Column:
    """Drop placeholder elements (for example a 'see full cast' link) from a list."""
    vals = list(values)
    return F.filter(_col(c), lambda x: x.isNull() | ~x.isin(vals))


def whole_money(c: Column | str) -> Column:
    """'$1,234' to 1234: '$', ',' and blanks removed, then read as a whole number.

    Anything that is not a plain number after that gives null.
    """
    digits = F.regexp_replace(_col(c), r"[$,\s\u00A0]", "")
    return digits.try_cast("bigint")


def known_money(c: Column | str) -> Column:
    """Like ``whole_money`` but a zero amount ('$0', '0') means unknown."""
    v = whole_money(c)
    return F.when(v != 0, v)


def parse_amount(c: Column | str) -> Column:
    """Commas removed, then the first run of digits as a whole number; else null."""
    digits = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), r"(\d+)", 1)
    return digits.try_cast("bigint")


def parse_decimal(c: Column | str) -> Column:
    """First decimal number in the text ('$8.97' gives 8.97); else null."""
    num = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), r"(\d+(?:\.\d+)?)", 1)
    return num.try_cast("double")


# Currency symbols written before an amount, and the code each stands for.
CURRENCY_SYMBOLS = {"€": "EUR", "£": "GBP", "$": "USD", "": "USD"}


def parse_currency(c: Column | str) -> Column:
    """Currency code of an amount: the text before its first digit, blanks removed.

    '€' is EUR, '£' is GBP, '$' or nothing is USD; other text is kept as is.
    Null when the text holds no digit.
    """
    c = _col(c)
    prefix = F.regexp_replace(F.regexp_extract(c, r"^([^0-9]*)[0-9]", 1), _ALL_BLANKS, "")
    mapped = F.coalesce(
        F.try_element_at(
            F.create_map(*[F.lit(x) for kv in CURRENCY_SYMBOLS.items() for x in kv]), prefix
        ),
        prefix,
    )
    return F.when(c.rlike("[0-9]"), mapped)


def leading_int(c: Column | str) -> Column:
    """'104 min' to 104: the leading whole number, null when there is none."""
    return F.regexp_extract(_col(c), r"^[\s\u00A0]*(\d+)", 1).try_cast("int")


def plain_int(c: Column | str) -> Column:
    """The text as a whole number when it is only digits (blanks allowed), else null."""
    s = strip_blanks(c)
    return F.when(s.rlike(r"^\d+$"), s.try_cast("int"))


def id_from_url(c: Column | str) -> Column:
    """Second-last token of a URL split on '/' and '?'."""
    return F.try_element_at(F.split(_col(c), r"[/?]"), F.lit(-2))


def split_list(c: Column | str, sep: str = ", ") -> Column:
    """Delimited text to an array; null stays null."""
    import re

    return F.split(_col(c), re.escape(sep))


def combination_key(c: Column | str, sort: bool = False, sep: str = " | ") -> Column:
    """Join list elements with a spaced bar, sorting them first when asked."""
    c = _col(c)
    return F.array_join(F.array_sort(c) if sort else c, sep)


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``; other values and nulls pass through."""
    c = _col(c)
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def multi_valued_flag(c: Column | str) -> Column:
    """1 if the list has more than one element, else 0 (null lists give 0)."""
    return F.when(F.size(_col(c)) > 1, 1).otherwise(0)


# --- folding titles to ASCII file keys ------------------------------------

# Latin letters that are not a base letter plus accents, and their ASCII spelling.
LATIN_LIGATURES = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe",
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l",
    "Þ": "Th", "þ": "th", "Ð": "D", "ð": "d", "ı": "i", "Ħ": "H", "ħ": "h",
}


def _accent_table() -> tuple[str, str]:
    """Single-letter accent folds built by rule from Unicode decomposition.

    Every letter of the Latin-1 Supplement and Latin Extended-A/B blocks that
    decomposes into an ASCII letter plus combining marks maps to that letter.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        if ch in LATIN_LIGATURES:
            continue
        base = "".join(b for b in unicodedata.normalize("NFD", ch) if not unicodedata.combining(b))
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def fold_accents(c: Column | str) -> Column:
    """Replace accented Latin letters by their base letters; other text unchanged."""
    out = F.translate(_col(c), _ACCENT_SRC, _ACCENT_DST)
    for k, v in LATIN_LIGATURES.items():
        out = F.regexp_replace(out, k, v)
    return out


def asset_key(c: Column | str) -> Column:
    """File key of a title: '/' becomes '-', then accents are folded to ASCII."""
    return fold_accents(F.translate(_col(c), "/", "-"))
