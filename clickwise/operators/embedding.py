"""Batch embedding of item texts with a caller-supplied encoder.

The encoder runs inside executor tasks (``mapInPandas``): each task
builds it once from a factory and encodes Arrow batches. A batch that fails is
retried row by row; rows that still fail are logged and returned with
their error instead of a vector, so the caller can drop or retry them.
Task retries may call the encoder again for the same rows.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.features import latest_vectors
from clickwise.session import ship_package

log = logging.getLogger(__name__)

WORD = re.compile(r"[^\W_]{2,}|_{2,}", re.UNICODE)


class HashingEncoder:
    """A deterministic local text encoder: signed feature hashing of
    lower-cased terms into ``width`` dimensions, scaled to unit length."""

    def __init__(self, width: int = 64):
        self.width = width

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.width))
        for row, text in enumerate(texts):
            if text is None:
                raise ValueError("no text to embed")
            for term in WORD.findall(text.lower()):
                h = int.from_bytes(hashlib.blake2b(term.encode(), digest_size=8).digest(), "little")
                out[row, h % self.width] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def embed_texts(texts: DataFrame, encoder_factory: Callable[[], object] = HashingEncoder,
                partitions: int | None = None, batch_size: int = 64) -> DataFrame:
    """``(cid, text)`` to ``(cid, vector, error)``; exactly one of the last two is set.

    ``partitions`` limits the number of tasks that call the encoder, for one
    that can't serve the whole cluster at once.
    """
    ship_package(texts.sparkSession)

    def run(batches):
        encoder = encoder_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                try:
                    vectors = list(np.asarray(encoder.encode(chunk["text"].tolist()), dtype=np.float64))
                    errors = [None] * len(chunk)
                except Exception:
                    vectors, errors = [], []
                    for text in chunk["text"].tolist():
                        try:
                            vectors.append(np.asarray(encoder.encode([text])[0], dtype=np.float64))
                            errors.append(None)
                        except Exception as exc:
                            log.warning("embedding failed: %s", exc)
                            vectors.append(None)
                            errors.append(f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame({"cid": chunk["cid"].to_numpy(), "vector": vectors, "error": errors})

    texts = texts.select("cid", "text")
    return (texts.repartition(partitions) if partitions else texts.repartition("cid")).mapInPandas(
        run, "cid bigint, vector array<double>, error string")


def vector_status(embeddings: DataFrame, items: DataFrame) -> DataFrame:
    """``cid, ItemId, status`` of each catalog item's saved vector.

    'missing': no delivery for the item; 'invalid': deliveries, but no valid
    vector; 'stale': the vector is older than the item's latest export; 'kept'
    otherwise.
    """
    delivered = embeddings.select("ItemId").distinct().withColumn("_delivered", F.lit(True))
    valid = latest_vectors(embeddings).select("ItemId", "embedded_at")
    status = (F.when(F.col("_delivered").isNull(), "missing").when(F.col("embedded_at").isNull(), "invalid")
              .when(F.col("embedded_at") < F.col("Exported").cast("timestamp"), "stale").otherwise("kept"))
    return items.select("cid", "ItemId", "Exported").join(delivered, "ItemId", "left").join(valid, "ItemId", "left").select(
        "cid", "ItemId", status.alias("status"))


def refresh_vectors(embeddings: DataFrame, status: DataFrame, texts: DataFrame, model: str,
                    encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """New deliveries for items that are not 'kept': ``ItemId, model, vector, embedded_at, error``.

    Only their texts reach the encoder. Rows that fail have an error and no vector.
    """
    due = status.where(F.col("status") != "kept")
    found = embed_texts(texts.join(due.select("cid"), "cid", "left_semi"), encoder_factory)
    return found.join(due.select("cid", "ItemId"), "cid").select(
        "ItemId", F.lit(model).alias("model"), F.col("vector").cast("array<float>").alias("vector"),
        F.current_timestamp().alias("embedded_at"), "error")


def split_embeddings(embedded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors of the rows that worked, and the failed rows with their errors."""
    return (embedded.where(F.col("error").isNull()).select("cid", "vector"),
            embedded.where(F.col("error").isNotNull()).select("cid", "error"))
