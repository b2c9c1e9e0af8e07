"""Which vectors can be computed with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(embeddings: DataFrame, *, below: float = float("inf")) -> DataFrame:
    """The rows of ``embeddings`` whose embedding is there and holds only finite components under ``below`` in size.

    Vectors of another length than most are left out too, as they can't be compared.
    """
    inside = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < below), F.lit(False)))
    good = embeddings.where(F.coalesce(inside & (F.size("embedding") > 0), F.lit(False)))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return good.where(F.size("embedding") == (usual[0].n if usual else 0))
