"""Visible text of HTML bodies.

Markup is removed with JVM regular expressions: comments, then script and
style elements with their content (an unclosed one runs to the end), then
every remaining tag. Quoted attribute values may hold '>'. Entities are
then decoded once by the standard HTML5 rules (named and numeric; unknown
ones stay as written) with a vectorized pandas UDF, the only step regular
expressions cannot express.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT = r"(?s)<!--.*?(?:-->|$)"
SCRIPT_OR_STYLE = r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)"
TAG = r"""(?s)<[A-Za-z/!?][^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*>"""


@F.pandas_udf(T.StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """HTML5 entity decoding, applied once, per Arrow batch."""
    return text.map(lambda s: html.unescape(s) if isinstance(s, str) and "&" in s else s)


def strip_markup(text: Column) -> Column:
    """Text between tags, no separator added; entities still encoded."""
    no_comments = F.regexp_replace(text, COMMENT, "")
    no_code = F.regexp_replace(no_comments, SCRIPT_OR_STYLE, "")
    return F.regexp_replace(no_code, TAG, "")


def visible_text(text: Column) -> Column:
    """Visible text of an HTML body; null stays null."""
    from pyspark.sql import SparkSession
    from clickwise.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return decode_entities(strip_markup(text))
