"""Line splitting and line formatting, as column expressions.

The ingest reads a delimited line the way ``String.split(",")`` does on the JVM: split at every
comma with no quoting, unescaping or trimming, then drop the empty fields at the end. A line with
fewer than three remaining fields cannot be loaded. ``F.split`` alone keeps trailing empty
fields, so the trailing commas are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First field of the header line that most landed files start with.
HEADER_FIRST_FIELD = "VGT_Datashare_ID"
# Names of the first three fields, which the ingest loads.
LOADED_FIELDS = ("VGT_Datashare_ID", "LOB", "BTN")
MIN_FIELDS = len(LOADED_FIELDS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """The fields of a comma-delimited line, trailing empty fields dropped.

    A blank line and a line of only commas have no fields; a null line gives null.
    """
    kept = F.rtrim(_col(value), F.lit(","))
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, ",", -1))


# Stand for a comma and a quote inside a quoted field, and for the mark itself, while a line is split.
_MARK = "\u0001"
_KEPT = {_MARK: f"{_MARK}m", ",": f"{_MARK}c", '"': f"{_MARK}q"}


def well_quoted(value: Column | str) -> Column:
    """True when every double quote of a line encloses a whole field or is doubled inside one."""
    parts = F.split(_col(value), '"', -1)
    last = F.size(parts) - 1
    # What stands between a closing and an opening quote, with the ends of the line as commas.
    between = F.filter(F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.concat(F.when(i == 0, ",").otherwise(""), part, F.when(i == last, ",").otherwise("")))), lambda part: part.isNotNull())
    return (last == 0) | ((last % 2 == 0) & F.forall(between, lambda part: (part == "") | (part.startswith(",") & part.endswith(","))))


def split_quoted_fields(value: Column | str) -> Column:
    """The fields of a ``well_quoted`` line. Commas inside quotes are text and a doubled quote is one quote.

    Nothing is trimmed. Empty fields at the end are dropped, quoted or not.
    """
    parts = F.split(F.replace(_col(value), F.lit(_MARK), F.lit(_KEPT[_MARK])), '"', -1)
    last = F.size(parts) - 1
    plain = F.transform(parts, lambda part, i: F.when(i % 2 == 1, F.replace(part, F.lit(","), F.lit(_KEPT[","]))).when((part == "") & (i > 0) & (i < last), _KEPT['"']).otherwise(part))

    def text(kept: Column) -> Column:
        for sign in (",", '"', _MARK):
            kept = F.replace(kept, F.lit(_KEPT[sign]), F.lit(sign))
        return kept

    return F.transform(split_fields(F.array_join(plain, "")), text)


def field(fields: Column | str, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, null when the line is shorter."""
    return F.try_element_at(_col(fields), F.lit(position))


def line_parts(value: Column | str = "value") -> dict[str, Column]:
    """Columns describing one raw line: its fields, field count and kind.

    ``well_formed`` means at least three fields; ``header`` is a well-formed line whose first field
    is exactly the header name; ``data`` is a well-formed line that is not a header.
    """
    fields = split_fields(value)
    n = F.size(fields)
    well_formed = n >= MIN_FIELDS
    header = well_formed & (field(fields, 1) == HEADER_FIRST_FIELD)
    return {
        "fields": fields,
        "n_fields": n,
        "well_formed": well_formed,
        "header": header,
        "data": well_formed & ~header,
    }


def with_line_parts(df, value: str = "value"):
    """Add ``fields``, ``n_fields``, ``well_formed``, ``header`` and ``data`` to a frame of lines,
    plus ``id``, ``lob``, ``btn`` (fields 1-3) for convenience."""
    parts = line_parts(value)
    out = df.withColumns(parts)
    return out.withColumns({
        "id": field("fields", 1),
        "lob": field("fields", 2),
        "btn": field("fields", 3),
    })


def format_delimited_line(*cols: Column | str, sep: str = ", ", null_text: str = "null") -> Column:
    """Join values into one unquoted line; a null value prints as ``null_text``."""
    return F.array_join(F.array(*[_col(c).cast("string") for c in cols]), sep, null_text)


def format_cogroup_line(key: Column | str, left: Column | str, right: Column | str, null_text: str = "null") -> Column:
    """``key,`` then each left value and each right value, every one followed by a comma."""
    values = F.concat(
        F.array(_col(key).cast("string")),
        _col(left).cast("array<string>"),
        _col(right).cast("array<string>"),
    )
    return F.concat(F.array_join(values, ",", null_text), F.lit(","))
