"""Scalar trip features and geocoder helpers as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_borough(address: Column | str) -> Column:
    """Text before the first comma of a ``Borough,Zone`` address (whole text if no comma).

    Case and blanks are kept; a missing address gives a missing borough.
    """
    return F.substring_index(_col(address), ",", 1)


def week_of_month(ts: Column | str) -> Column:
    """1 for days 1-7, 2 for 8-14, 3 for 15-21, 4 for 22-28, 5 for 29-31; NULL for NULL."""
    return F.ceil(F.dayofmonth(_col(ts)) / F.lit(7)).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; false when the time is missing."""
    return F.coalesce(F.weekday(_col(ts)) >= 5, F.lit(False))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, from wall-clock values (no zone, no DST shift)."""
    return (_col(end) - _col(start)).cast("decimal(20,6)").cast("double")


def geocode_query(address: Column | str) -> Column:
    """The geocoder's query text: each blank as ``%20`` and each ``/`` as ``,``."""
    a = _col(address)
    return F.replace(F.replace(a, F.lit(" "), F.lit("%20")), F.lit("/"), F.lit(","))


def reply_hit(reply: Column | str) -> Column:
    """Coordinates of the first hit of a geocoder reply, or NULL.

    A reply is a hit when it is a JSON object whose ``data`` array is non-empty and whose first
    element has numeric ``longitude`` and ``latitude``.  Errors, ``[]``, ``[[]]``, non-JSON text
    and missing replies give NULL; malformed input never fails.

    The parser ignores what follows a complete value, so the reply is parsed inside a list and
    inside an object: only a text that is one JSON value closes both.
    """
    parsed = _whole_reply(reply)
    longitude, latitude = (_number(parsed, f"$[0].data[0].{name}") for name in ("longitude", "latitude"))
    return F.when(longitude.isNotNull() & latitude.isNotNull(),
                  F.struct(longitude.alias("longitude"), latitude.alias("latitude")))


def _whole_reply(reply: Column | str) -> Column:
    """A list with the reply's value, or NULL if the reply is not one JSON value."""
    whole = F.try_parse_json(F.concat(F.lit('{"reply":'), _col(reply), F.lit("}"))).isNotNull()
    return F.when(whole, F.try_parse_json(F.concat(F.lit("["), _col(reply), F.lit("]"))))


def _number(parsed: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(parsed, path, "double"))


def reply_points(reply: Column | str) -> Column:
    """All hits of a geocoder reply in order, as an array; a hit without numbers has missing ones."""
    hits = F.try_variant_get(_whole_reply(reply), "$[0].data", "array<variant>")
    return F.transform(hits, lambda hit: F.struct(
        _number(hit, "$.longitude").alias("longitude"), _number(hit, "$.latitude").alias("latitude")))
