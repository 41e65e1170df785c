"""Column expressions.  Everything here compiles to JVM expressions inside
whole-stage code generation; no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a URL: after an optional "scheme://" (any case), up to the first '/', ':',
# '?' or '#'.
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/:?#]*)"

# A dotted IPv4 address: four decimal numbers, nothing around them.
_IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# One document term: a single Han ideograph, or a maximal run of other letters/digits.
_IDEOGRAPH = r"[\p{IsHan}&&\p{IsIdeographic}&&\p{L}]"
DOC_TERM_PATTERN = rf"{_IDEOGRAPH}|[\p{{L}}\p{{Nd}}&&[^{_IDEOGRAPH}]]+"

# The ASCII white-space characters.
BLANKS = " \t\n\x0b\f\r"

# Signed decimal integer text.  Patterns end in \z: "$" would also match before a
# trailing newline.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url) -> Column:
    """Lower-cased host of a URL, null when empty or when the URL is '-'.

    Works on malformed URLs too (no scheme, blanks, underscores), where a strict URL
    parser would give null.
    """
    url = _c(url)
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    return F.when(url == F.lit("-"), F.lit(None).cast("string")).otherwise(host)


def ipv4_number(ip) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for an exact dotted IPv4 address, else null.

    One pattern test and one split per row; each octet is at most three digits, so
    the casts cannot fail.
    """
    ip = _c(ip)
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, F.lit(i)).cast("long") for i in range(4)]
    ok = F.greatest(*octets) <= 255
    value = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
             + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(ip.rlike(_IPV4_PATTERN), F.when(ok, value))


def packed_time(packed) -> Column:
    """A packed ``yyyyMMddHHmmss`` value (text or number) as a UTC timestamp.

    Null when it is not exactly 14 digits or not a real calendar time.  The time zone
    is given explicitly, so the result does not depend on the session zone.
    """
    text = _c(packed).cast("string")
    # make_timestamp rolls second 60 into the next minute; a real time stops at 59.
    ok = text.rlike(r"^[0-9]{14}\z") & (F.substring(text, 13, 2) < F.lit("60"))

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                              part(13, 2).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(ok, ts)


def packed_time_valid(packed) -> Column:
    return packed_time(packed).isNotNull()


def word_tokens(value, blanks: str = " ") -> Column:
    """Split a line at every single character of ``blanks``, dropping trailing empty tokens.

    An empty line gives one empty token; a line of only blanks gives none; two
    blanks between words give one empty token.  By default tabs and other white space
    stay inside tokens; ``BLANKS`` splits at all of ASCII's.
    """
    value = _c(value)
    stripped = F.rtrim(value, F.lit(blanks))
    return (F.when(value == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, blanks if len(blanks) == 1 else f"[{blanks}]", -1)))


def doc_terms_expr(text) -> Column:
    """Terms of a text: lower-cased; each Han character alone; other maximal runs of
    letters or digits; everything else separates."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(DOC_TERM_PATTERN), 0)


def upper_op(op) -> Column:
    return F.upper(_c(op))


def integer_text(value) -> Column:
    """A signed decimal integer text as a long, null when it is not one."""
    value = _c(value)
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("long"))


def unit_interval_hash(seed: int, *cols) -> Column:
    """A value in [0, 1) determined only by the seed and the given columns.

    The same rows get the same value on any partitioning, unlike ``rand``.
    """
    h = F.xxhash64(F.lit(seed), *[_c(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
