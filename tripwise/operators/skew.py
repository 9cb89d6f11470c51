"""Whether a trip gives the model the same inputs in training and as a scoring request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.requests import aligned_requests
from tripwise.sources.parquet import MODEL_INPUTS

TOLERANCE = 1e-9


def input_differences(processed: DataFrame, requests: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Per model input, in how many trips its value in training and in scoring differ.

    Each request's ``request_id`` is the ``id`` of its trip in ``processed``.
    Doubles may differ by 1e-9, text not at all, and NULL differs from every
    value. Trips whose request is rejected are counted apart. All inputs are
    compared in one pass.
    """
    served = aligned_requests(requests, landmarks).select(F.col("request_id").alias("id"), F.struct(*MODEL_INPUTS).alias("served"))
    pairs = processed.select("id", F.struct(*MODEL_INPUTS).alias("trained")).join(served, "id", "left")
    text = {f.name for f in processed.schema if f.dataType.typeName() == "string"}

    def differ(name):
        a, b = F.col(f"trained.{name}"), F.col(f"served.{name}")
        same = a.eqNullSafe(b)
        if name not in text:
            same = same | F.coalesce(F.abs(a - b) <= TOLERANCE, F.lit(False))
        return F.count_if(F.col("served").isNotNull() & ~same)

    totals = pairs.agg(F.count("*").alias("trips"), F.count_if(F.col("served").isNull()).alias("rejected"),
                       F.array(*[differ(c) for c in MODEL_INPUTS]).alias("counts"))
    names = F.array(*[F.lit(c) for c in MODEL_INPUTS])
    return totals.select("trips", "rejected", F.posexplode("counts").alias("at", "differing")).select(
        (F.col("at") + 1).alias("position"), F.get(names, F.col("at")).alias("feature"), "trips", "rejected", "differing")
