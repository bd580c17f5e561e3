"""Parsing, labelling, text and seeded-draw expressions.

All helpers build JVM-side expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcraft.schemas import RATE

# White space as Java's \s plus Unicode separators (no-break and wide spaces).
_WS = r"[\s\p{Z}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as characters: Java's \s (space, tab, line feed,
# vertical tab, form feed, carriage return) and the Unicode separators
# (no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space).
_WS_CHARS = (" \t\n\u000b\f\r\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
             "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_space(c) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.btrim(_col(c), F.lit(_WS_CHARS))


def strict_iso_date(c) -> Column:
    """Text to date when, once trimmed, it is an existing date written yyyy-MM-dd.

    Any other spelling (``2025/01/02``, ``02-01-2025``, ``20250102``, junk, year
    0000 or an impossible day such as ``2025-02-30``) gives NULL instead of an
    error.
    """
    # Text that a date is written back as needs no trimming and no pattern.
    day = _col(c).try_cast("date")
    plain = (day.cast("string") == _col(c)) & day.between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date"))
    t = strip_space(c)
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.substring(t, 1, 4) != "0000")
    return F.when(plain, day).when(well_formed, t.try_cast("date"))


# A number from 0 to 100 followed by %, white space allowed around both parts.
_PERCENT = r"^(\d+(?:\.\d+)?)" + _WS + "*%$"


def percent_fraction(c) -> Column:
    """``15%`` to 0.1500 as decimal(7,4); NULL unless a number 0..100 and ``%``."""
    # Whole numbers written plainly need no trimming and no pattern.
    whole = F.substring_index(_col(c), "%", 1).try_cast("int")
    plain = (F.concat(whole.cast("string"), F.lit("%")) == _col(c)) & whole.between(0, 100)
    # Without a match the number is empty text, which casts to NULL.
    value = F.regexp_extract(strip_space(c), _PERCENT, 1).try_cast("decimal(12,6)")
    return (F.when(plain, (whole.cast("decimal(3,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(RATE))
            .when(value <= 100, (value * F.lit(0.01).cast("decimal(3,2)")).cast(RATE)))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def weekday_monday0(d) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(d))


def month_key(d) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def item_label(category, style) -> Column:
    """Item label ``Category (Style)``; NULL when either part is NULL."""
    return F.concat(_col(category), F.lit(" ("), _col(style), F.lit(")"))


def normalize_text(c) -> Column:
    """Lower-case, then delete every character that is not a letter, number,
    underscore or white space. Punctuation is deleted, not replaced."""
    return F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}_\s\p{Z}]", "")


def tokens(c) -> Column:
    """Words of normalised text: maximal runs of non-white-space characters."""
    norm = normalize_text(c)
    return F.coalesce(F.regexp_extract_all(norm, F.lit(rf"[^\s\p{{Z}}]+"), F.lit(0)),
                      F.array().cast("array<string>"))


def bigrams(token_array) -> Column:
    """Adjacent token pairs joined by one space; empty under two tokens."""
    t = _col(token_array)
    n = F.size(t)
    pairs = F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def sentiment_label(score, band: float = 0.1) -> Column:
    """Positive above ``band``, Negative below ``-band``, else Neutral (strict)."""
    s = _col(score)
    return (F.when(s > band, "Positive").when(s < -band, "Negative").otherwise("Neutral"))


def satisfaction_pct(score) -> Column:
    """(score + 1) / 2 x 100, rounded half to even to one place."""
    return F.bround((_col(score) + 1) / 2 * 100, 1)


def clip_at_zero(c) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``)."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def hashed_uniform(seed: int, salt: str, *keys) -> Column:
    """A uniform draw in [0, 1) that depends only on seed, salt and the keys.

    Built from the first 52 bits of an MD5 digest, so it is identical under
    any partitioning, on any rerun, and in any engine that has MD5.
    """
    parts = [F.lit(str(seed)), F.lit(salt)] + [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))
