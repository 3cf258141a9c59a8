"""Cleansing expressions: trimming, code decoding, key splitting, date parsing
and the amount/price repairs of the sales rules.

Every function returns a ``Column`` so that rules compose inside one
``select`` and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    r"\x{9}\x{A}\x{B}\x{C}\x{D}\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_EDGE_WHITESPACE = rf"^[{UNICODE_WHITESPACE}]+|[{UNICODE_WHITESPACE}]+$"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: "str | Column") -> Column:
    """Remove ASCII spaces (U+0020 only) from both ends; NULL stays NULL."""
    return F.trim(_col(c))


def trim_whitespace(c: "str | Column") -> Column:
    """Remove every Unicode white space character from both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def trimmer(mode: str):
    """The trim function of a profile: ``"spaces"`` or ``"whitespace"``."""
    return trim_spaces if mode == "spaces" else trim_whitespace


def decode_codes(c: "str | Column", mapping: Mapping[str, str], default: str,
                 trim=trim_spaces) -> Column:
    """Trim, upper-case and map a code to its label; anything else, NULL
    included, gets ``default``."""
    code = F.upper(trim(_col(c)))
    expr = None
    for source, label in mapping.items():
        cond = code == F.lit(source)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def normalize_aliases(c: "str | Column", mapping: Mapping[str, str], blank: str,
                      trim=trim_spaces) -> Column:
    """Map trimmed aliases to a canonical value (case-sensitive); blank or
    NULL gives ``blank``; any other value passes through trimmed."""
    t = trim(_col(c))
    expr = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for source, label in mapping.items():
        expr = expr.when(t == F.lit(source), F.lit(label))
    return expr.otherwise(t)


def split_category_id(key: "str | Column", width: int = 5) -> Column:
    """Characters 1..width of a composite product key, '-' replaced by '_'."""
    return F.replace(F.substring(_col(key), 1, width), F.lit("-"), F.lit("_"))


def split_product_number(key: "str | Column", start: int = 7) -> Column:
    """The product key from character ``start`` onward ('' when shorter)."""
    return F.substring(_col(key), start, 2147483647)


def strip_prefix(c: "str | Column", prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive)."""
    x = _col(c)
    return F.when(x.startswith(prefix), F.substring(x, len(prefix) + 1, 2147483647)).otherwise(x)


def strip_separator(c: "str | Column", sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def fill_null(c: "str | Column", value) -> Column:
    """Replace NULL by ``value``."""
    return F.coalesce(_col(c), F.lit(value))


def _eight_chars(c: Column) -> Column:
    return F.length(c.cast("string")) == 8


def parse_int_date(c: "str | Column", strict: bool = True) -> Column:
    """Parse a ``yyyyMMdd`` integer date.

    NULL, 0, or a value whose decimal text is not exactly eight characters
    gives NULL. An eight-character value that names no calendar date raises
    when ``strict`` (the whole job fails) and gives NULL otherwise.
    """
    x = _col(c)
    text = x.cast("string")
    parsed = F.to_date(text, "yyyyMMdd") if strict else F.try_to_date(text, "yyyyMMdd")
    # Days that every month has are put together from the number: parsing text takes several times as long.
    digits = lambda n, modulus: (F.call_function("div", x.cast("long"), F.lit(n)) % modulus).cast("int")
    year, month, day = digits(10000, 10000), digits(100, 100), digits(1, 100)
    plain = x.between(10000000, 99999999) & month.between(1, 12) & day.between(1, 28)
    return (F.when(plain, F.make_date(year, month, day))
            .when(x.isNull() | (x == 0) | ~_eight_chars(x), F.lit(None).cast("date")).otherwise(parsed))


def usable_int_date(c: "str | Column") -> Column:
    """True when a ``yyyyMMdd`` integer is non-NULL, non-zero, eight characters
    long and a real calendar date; never NULL."""
    x = _col(c)
    ok = x.isNotNull() & (x != 0) & _eight_chars(x) & \
        F.try_to_date(x.cast("string"), "yyyyMMdd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def null_after(c: "str | Column", as_of) -> Column:
    """Keep a date when it is on or before ``as_of`` (None: the day of the run); later dates become NULL."""
    x = _col(c)
    return F.when(x <= (F.current_date() if as_of is None else F.lit(as_of).cast("date")), x)


def repair_amount(amount: "str | Column", qty: "str | Column", price: "str | Column") -> Column:
    """Sales amount: quantity * |price| when the amount is NULL, <= 0 or
    disagrees with it; otherwise the amount. Reads original values only."""
    s, q, p = _col(amount), _col(qty), _col(price)
    derived = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != derived)
    return F.when(bad, derived).otherwise(s)


def repair_price(amount: "str | Column", qty: "str | Column", price: "str | Column",
                 division: str = "integer") -> Column:
    """Unit price: when the price is NULL or <= 0, the *original* amount
    divided by quantity (NULL when quantity is 0 or NULL, or the amount is
    NULL); otherwise the price.

    ``division="integer"`` truncates toward zero (``-7 div 2 = -3``) and gives
    a bigint; ``"double"`` gives the exact quotient and a double column.
    """
    s, q, p = _col(amount), _col(qty), _col(price)
    bad = p.isNull() | (p <= 0)
    if division == "integer":
        quotient = F.when(q != 0, F.call_function("div", s.cast("long"), q.cast("long")))
        return F.when(bad, quotient).otherwise(p.cast("long"))
    quotient = F.when(q != 0, s.cast("double") / q.cast("double"))
    return F.when(bad, quotient).otherwise(p.cast("double"))
