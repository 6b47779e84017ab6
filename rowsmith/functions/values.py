"""Value rules: labels, lenient number and date readers, name and code normalization.

All are built-in column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.text import _col

# Label values, in the case the exports print them.
HIGH, LOW = "High", "low"
# The one count text labelled HIGH; the test is string equality, not a number.
HIGH_COUNT_TEXT = "5"
# Date layout used by ingestion dates and activity dates.
DATE_TEXT_FORMAT = "MM-dd-yyyy"
# Largest age accepted as valid.
MAX_AGE = 120

_UNICODE_SPACE_EDGES = r"(?U)^\s+|\s+$"
_UNICODE_SPACE_RUNS = r"(?U)\s+"


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (any Unicode white space, not just blanks)."""
    return F.regexp_replace(_col(c), _UNICODE_SPACE_EDGES, "")


def label_by_equality(count: Column | str, match: str = HIGH_COUNT_TEXT, high: str = HIGH, low: str = LOW) -> Column:
    """``high`` when the text equals ``match`` exactly, else ``low``; null stays null."""
    c = _col(count)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == F.lit(match), F.lit(high)).otherwise(F.lit(low))


def age_value(age: Column | str, max_age: int = MAX_AGE) -> Column:
    """The integer value of a valid age, else null.

    Valid: after stripping surrounding white space, one or more ASCII digits (leading zeros
    allowed) whose value is at most ``max_age``.
    """
    t = strip_space(age)
    digits = t.rlike(r"^[0-9]+\z")
    significant = F.regexp_replace(t, r"^0+", "")
    value = F.when(significant == "", F.lit(0)).when(F.length(significant) <= 9, significant.cast("int"))
    return F.when(digits & (value <= max_age), value)


def plain_integer_text(c: Column | str) -> Column:
    """True when the text is only ASCII digits (at least one), with nothing around them."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def lenient_amount(c: Column | str, precision: int = 14) -> Column:
    """A payment text read leniently: surrounding white space and thousands commas removed, then
    a decimal number with at most two fraction digits; null when it does not read so."""
    t = F.regexp_replace(strip_space(c), ",", "")
    ok = t.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z")
    return F.when(ok, t.try_cast(f"decimal({precision},2)"))


def strict_amount(c: Column | str) -> Column:
    """An amount field: optional '-', ASCII digits, optionally '.' and one or two digits; else null."""
    t = _col(c)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"), t.try_cast("decimal(38,2)"))


def signed_int_text(c: Column | str) -> Column:
    """The integer of a text that is, after stripping white space, an optional '-' and ASCII
    digits; null otherwise or when it does not fit in 32 bits."""
    t = strip_space(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))


def strict_date(c: Column | str, fmt: str = DATE_TEXT_FORMAT) -> Column:
    """A ``MM-dd-yyyy`` text (two-digit month and day, four-digit year, a real calendar date) as a
    date; null when it does not read so."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(t, fmt))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


# Cherokee folds to its capitals, unlike every other script.
_CHEROKEE_SMALL = "".join(map(chr, [*range(0xAB70, 0xABC0), *range(0x13F8, 0x13FE)]))
_CHEROKEE_CAPITAL = "".join(map(chr, range(0x13A0, 0x13F6)))
# Stands for the dotless i, which folds to itself but has a plain capital I. No text holds this noncharacter.
_DOTLESS_I_MARK = "\uffff"


def fold_case(c: Column | str) -> Column:
    """Unicode full case folding, so that 'STRASSE', 'Straße' and 'strasse' fold alike.

    Capitals bring together all letters that fold alike and expand the ligatures; lower-casing
    them gives the folded text, except for the final sigma, the dotless i and Cherokee. The dotless
    i is put aside in between, which also keeps the optimizer from merging the changes of case.
    Text of one byte a letter is ASCII, which folds by lower-casing alone.
    """
    lower = F.lower(_col(c))
    small = F.translate(lower, "ı", _DOTLESS_I_MARK)
    capital = F.translate(F.upper(small), _DOTLESS_I_MARK, "ı")
    folded = F.translate(F.lower(capital), "ς" + _CHEROKEE_SMALL, "σ" + _CHEROKEE_CAPITAL)
    return F.when(F.octet_length(_col(c)) == F.char_length(_col(c)), lower).otherwise(folded)


def normalize_name(c: Column | str) -> Column:
    """Case-folded, surrounding white space removed, inner white-space runs collapsed to one blank."""
    collapsed = F.regexp_replace(fold_case(c), _UNICODE_SPACE_RUNS, " ")
    return F.trim(collapsed)


def normalize_code(c: Column | str) -> Column:
    """A category code upper-cased, all white space removed and '-' turned into '_'."""
    return F.translate(F.regexp_replace(F.upper(_col(c)), _UNICODE_SPACE_RUNS, ""), "-", "_")


def fail_unless(ok: Column, message: Column | str) -> Column:
    """A predicate that is true when ``ok`` holds and raises ``message`` otherwise (null fails).

    Use it in ``where``: a filter is never pruned by column pruning, so the check runs under
    ``count()`` as well as under ``collect()`` or a write.
    """
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(msg))


def checked_key(key: Column | str, *required: Column | str, message: str) -> Column:
    """``key`` itself, or an error when it or any of ``required`` is null.

    Folding the check into a join key keeps it alive through joins and projections: a key is
    always read, whereas a check on a payload column disappears when that column is pruned.
    """
    k = _col(key)
    bad = k.isNull()
    for r in required:
        bad = bad | _col(r).isNull()
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(k)
