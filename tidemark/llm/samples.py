"""Labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Texts and labels (text, label) of at most `rows` labelled documents, chosen by a hash of their id.

    The chosen ids are few enough to broadcast, so the texts are filtered
    where they are read.  Rows with a null label are left out.
    """
    chosen = (labels.filter(F.col(label).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(label).cast("long").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
