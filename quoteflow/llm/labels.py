"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Texts of at most ``limit`` labelled documents: ``text``, ``label`` (0 or 1) and ``draw``.

    The sample is drawn by a hash of the id, so it does not depend on the
    order or partitioning of the rows; ``draw`` is that hash, for splitting
    the sample further. Rows with a null id or label are left out, and an id
    labelled twice counts as 1 if any label is. The ids are broadcast, which
    ``limit`` bounds.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("int").alias("label"))
              .withColumn("draw", F.xxhash64("_id")).orderBy("draw").limit(limit))
    return (documents.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
            .select(F.coalesce("text", F.lit("")).alias("text"), "label", "draw"))
