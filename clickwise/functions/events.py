"""Expressions over export fields: parameters, ids, times, URLs, locales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameter keys read from each click event.
DEFAULT_PARAM_KEYS = ["label", "engagement_time_msec", "page_title", "page_location", "page_referrer"]

# Accepted export time text: date, space or 'T', time with up to six
# fraction digits, then an optional zone suffix that is dropped.
TIMESTAMP_TEXT = (r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
                  r"(?: ?UTC|Z|[+-]\d{2}:?\d{2})?$")


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, without an exponent.

    Spark prints doubles of 1e7 and more in scientific notation; those are
    rewritten as plain decimals (up to 1e16) so that 1e9 reads '1000000000.0'.
    """
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,9)").cast("string"), "0+$", ""), r"\.$", ".0")
    size = F.abs(c)
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when((size >= 1e7) & (size < 1e16), plain) \
        .otherwise(c.cast("string"))


def param_text(params: Column, key: str) -> Column:
    """Text of parameter ``key`` in a key/value list.

    The first entry with exactly that key counts; its value is the first
    non-null of the string, int, float and double slots, else ''. An
    absent key gives null. No explode, so rows never multiply.
    """
    hits = F.filter(params, lambda p: p["key"] == F.lit(key))
    value = F.get(hits, 0)["value"]
    text = F.coalesce(value["string_value"], value["int_value"].cast("string"),
                      double_text(value["float_value"]), double_text(value["double_value"]),
                      F.lit(""))
    return F.when(F.size(hits) > 0, text)


def key_repeated(params: Column) -> Column:
    """True when any parameter key occurs more than once."""
    keys = F.transform(params, lambda p: p["key"])
    return F.size(keys) != F.size(F.array_distinct(keys))


def event_time(micros: Column) -> Column:
    """Epoch microseconds as UTC wall time (timestamp without zone)."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def user_key(browser_id: Column) -> Column:
    """Standard base64 of a binary browser id, with padding, on one line."""
    return F.regexp_replace(F.base64(browser_id), "[\r\n]", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_export_time(text: Column) -> Column:
    """Wall time of an export time string, or null when it is not valid."""
    date_part = F.regexp_extract(text, TIMESTAMP_TEXT, 1)
    time_part = F.regexp_extract(text, TIMESTAMP_TEXT, 2)
    candidate = F.concat_ws(" ", date_part, time_part)
    return F.when(text.rlike(TIMESTAMP_TEXT), candidate.try_cast("timestamp_ntz"))


def referrer_domain(url: Column) -> Column:
    """First 'www.' plus non-dot characters in a URL, else 'unknown'."""
    return F.coalesce(F.regexp_substr(url, F.lit(r"www\.[^.]+")), F.lit("unknown"))


def primary_language(locale: Column) -> Column:
    """Text before the first '-' of a locale, 'unknown' if null or empty."""
    head = F.substring_index(locale, "-", 1)
    return F.coalesce(F.when(head != "", head), F.lit("unknown"))


def interaction_key(uid: Column, cid: Column, day: Column) -> Column:
    """'uid_cid_YYYY-MM-DD', the key of one browser-item-day interaction."""
    return F.concat_ws("_", uid.cast("string"), cid.cast("string"), F.date_format(day, "yyyy-MM-dd"))
