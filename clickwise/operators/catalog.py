"""The content catalog: latest rows, item codes, descriptive text, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.html import visible_text
from clickwise.operators.encoding import dictionary
from clickwise.sources.schemas import CATALOG_COLUMNS

ITEM_COLUMNS = ["cid", "ItemId", "ItemName", "TemplateName", "Category", "Subject", "Heading",
                "Teaser", "Text", "Created", "Expires", "Exported"]

TEXT_FIELDS = ["ItemName", "TemplateName", "Subject", "Heading", "Teaser", "Text"]


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """One row per ItemId: latest Exported, ties by the greatest Heading.

    A maximum over (Exported, Heading, rest) structs: it combines partially
    before the shuffle, so a heavily re-exported item costs no more than others.
    """
    rest = [c for c in catalog.columns if c not in ("ItemId", "Exported", "Heading")]
    best = F.max(F.struct("Exported", "Heading", *rest)).alias("_best")
    return catalog.groupBy("ItemId").agg(best).select(
        "ItemId", *[F.col(f"_best.{c}").alias(c) for c in catalog.columns if c != "ItemId"]
    ).select(*catalog.columns)


def catalog_with_ids(catalog: DataFrame, codes: DataFrame) -> DataFrame:
    """Latest catalog rows of clicked items with their ``cid``; TemplateId dropped."""
    items = dictionary(codes, "item", "ItemId", "cid")
    return latest_catalog(catalog).join(items, "ItemId", "inner").select(*ITEM_COLUMNS)


def plain_text(catalog: DataFrame) -> DataFrame:
    """Visible text of the latest HTML body of each item."""
    return latest_catalog(catalog.select("ItemId", "Exported", "Heading", "Text")) \
        .select("ItemId", visible_text(F.col("Text")).alias("plain"))


def item_text(items: DataFrame, null_text: str = "nan") -> DataFrame:
    """Six 'Label: value' lines per item; only Text is stripped of markup."""
    values = {c: F.col(c) for c in TEXT_FIELDS}
    values["Text"] = visible_text(F.col("Text"))
    lines = [F.concat(F.lit(f"{c}: "), F.coalesce(values[c], F.lit(null_text))) for c in TEXT_FIELDS]
    return items.select("cid", F.concat_ws("\n", *lines).alias("text"))


def merge_catalog(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge an export batch into the current catalog: latest export wins.

    The merge is a maximum per ItemId, so any batch split or order gives
    the same table and applying a batch twice changes nothing.
    """
    batch = batch.select(*CATALOG_COLUMNS)
    combined = batch if current is None else current.select(*CATALOG_COLUMNS).unionByName(batch)
    return latest_catalog(combined)
