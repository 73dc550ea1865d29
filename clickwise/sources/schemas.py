"""Declared schemas of the raw inputs. Nothing is inferred on read."""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

PAGE_EVENTS = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("hashed_user_pseudo_id", T.BinaryType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]))),
    T.StructField("device", T.StructType([
        T.StructField("operating_system", T.StringType()),
        T.StructField("language", T.StringType()),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
    ])),
])

CLICK_EXPORT = T.StructType([
    T.StructField("EventTimestamp", T.StringType()),
    T.StructField("UserId", T.StringType()),
    T.StructField("ContentItemId", T.StringType()),
    T.StructField("EngagementTimeMsec", T.DoubleType()),
    T.StructField("PageTitle", T.StringType()),
    T.StructField("PageLocation", T.StringType()),
    T.StructField("PageReferrer", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("DeviceLang", T.StringType()),
    T.StructField("DeviceOS", T.StringType()),
])

CATALOG_ITEMS = T.StructType([
    T.StructField("ItemId", T.StringType()),
    T.StructField("TemplateId", T.LongType()),
    T.StructField("ItemName", T.StringType()),
    T.StructField("TemplateName", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Subject", T.StringType()),
    T.StructField("Heading", T.StringType()),
    T.StructField("Teaser", T.StringType()),
    T.StructField("Text", T.StringType()),
    T.StructField("Created", T.TimestampNTZType()),
    T.StructField("Expires", T.TimestampNTZType()),
    T.StructField("Exported", T.TimestampNTZType()),
])

ITEM_EMBEDDINGS = T.StructType([
    T.StructField("ItemId", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("embedded_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

CLEAN_EVENTS = T.StructType([
    T.StructField("EventTimestamp", T.TimestampNTZType()),
    T.StructField("UserId", T.StringType()),
    T.StructField("ContentItemId", T.StringType()),
    T.StructField("EngagementTimeMsec", T.DoubleType()),
    *[T.StructField(c, T.StringType()) for c in (
        "PageTitle", "PageLocation", "PageReferrer", "City", "Region",
        "Country", "DeviceLang", "DeviceOS")],
])

REQUESTS = T.StructType([
    T.StructField("eid", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("cid", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("prev_resp", T.ArrayType(T.LongType())),
    T.StructField("future_resp", T.ArrayType(T.LongType())),
])

CATALOG_COLUMNS = [f.name for f in CATALOG_ITEMS.fields]
