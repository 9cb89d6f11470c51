"""Parsing, validation and feature alignment of raw JSON trip requests.

A request never fails the job: each row is parsed on its own and a row that
breaks a rule keeps a ``reason``. Checks run in a fixed order and the first
failure is the reason given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.parsing import (parse_decimal, parse_integral, parse_request_time,
                                        strip_space)
from tripwise.operators.features import trip_features
from tripwise.sources.parquet import MODEL_INPUTS

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
DEFAULT_PASSENGERS = 1
DEFAULT_VENDOR = 1
DEFAULT_FLAG = "N"
MIN_PASSENGERS = 1
MAX_PASSENGERS = 6
FLAG_VALUES = ("Y", "N")

PARSED_COLUMNS = ["pickup_datetime", *COORDINATES, "passenger_count", "vendor_id", "store_and_fwd_flag"]


def _field_text(field: str) -> Column:
    """The JSON field as text (numbers as written), NULL when absent or null."""
    return F.expr(f"try_variant_get(__v, '$.{field}', 'string')")


def normalized_flag(raw: Column) -> Column:
    """'Y' or 'N' after stripping any white space and upper-casing; NULL when not normalizable."""
    norm = F.upper(strip_space(F.coalesce(raw, F.lit(DEFAULT_FLAG))))
    return F.when(norm.isin(*FLAG_VALUES), norm)


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Request rows with ``__obj`` (payload is a JSON object) and each field's raw text."""
    parsed = requests.select("*", F.expr("try_parse_json(payload)").alias("__v"))
    fields = ["pickup_datetime", *COORDINATES, "passenger_count", "vendor_id", "store_and_fwd_flag"]
    return parsed.select(
        *requests.columns,
        (F.col("__v").isNotNull() & F.col("payload").rlike(r"^\s*\{")).alias("__obj"),
        *[_field_text(f).alias(f"__raw_{f}") for f in fields],
    )


def _checked(texts: DataFrame) -> DataFrame:
    raw = {f: F.col(f"__raw_{f}") for f in PARSED_COLUMNS}
    absent = lambda field: F.col("__obj") & raw[field].isNull()  # an unreadable payload gets no defaults
    passengers = F.coalesce(parse_integral(raw["passenger_count"]), F.when(absent("passenger_count"), F.lit(DEFAULT_PASSENGERS)))
    vendor = F.coalesce(parse_integral(raw["vendor_id"]), F.when(absent("vendor_id"), F.lit(DEFAULT_VENDOR)))
    values = texts.select(
        *[c for c in texts.columns if not c.startswith("__raw_")],
        *[F.col(f"__raw_{f}") for f in PARSED_COLUMNS],
        parse_request_time(raw["pickup_datetime"]).alias("pickup_datetime"),
        *[parse_decimal(raw[c]).alias(c) for c in COORDINATES],
        passengers.cast("bigint").alias("passenger_count"),
        vendor.cast("bigint").alias("vendor_id"),
        F.coalesce(raw["store_and_fwd_flag"], F.when(absent("store_and_fwd_flag"), F.lit(DEFAULT_FLAG))).alias("store_and_fwd_flag"),
    )
    reason = F.when(~F.col("__obj"), F.lit("payload is not a JSON object"))
    reason = reason.when(F.col("__raw_pickup_datetime").isNull(), F.lit("pickup_datetime is required"))
    reason = reason.when(F.col("pickup_datetime").isNull(), F.lit("pickup_datetime is not a valid date and time"))
    for c in COORDINATES:
        reason = reason.when(F.col(f"__raw_{c}").isNull(), F.lit(f"{c} is required"))
        reason = reason.when(F.col(c).isNull(), F.lit(f"{c} is not a number"))
    reason = reason.when(
        F.col("passenger_count").isNull() | ~F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS),
        F.lit(f"passenger_count must be an integer from {MIN_PASSENGERS} to {MAX_PASSENGERS}"))
    reason = reason.when(F.col("vendor_id").isNull(), F.lit("vendor_id must be an integer"))
    return values.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def checked_requests(requests: DataFrame) -> DataFrame:
    """Every request row with the joint verdict of ``validate_requests`` and ``normalize_flag``.

    Holds ``valid``, ``reason``, the parsed values with the normalized flag, and the raw field texts.
    """
    checked = _checked(parse_payloads(requests))
    flag = F.when(F.col("__obj"), normalized_flag(F.col("__raw_store_and_fwd_flag")))
    reason = F.coalesce("reason", F.when(flag.isNull(), F.lit("store_and_fwd_flag must be Y or N")))
    return (checked.withColumns({"store_and_fwd_flag": flag, "reason": reason})
            .withColumn("valid", F.col("reason").isNull()))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request row: validity, first failing reason and the values that parsed.

    The flag is kept as its text; ``normalize_flag`` judges it.
    """
    checked = _checked(parse_payloads(requests))
    parsed_ok = {
        "passenger_count": F.when(F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS),
                                  F.col("passenger_count")),
    }
    return checked.select("request_id", "received_at", "valid", "reason",
                          *[parsed_ok.get(c, F.col(c)).alias(c) for c in PARSED_COLUMNS])


def normalize_flag(requests: DataFrame) -> DataFrame:
    """Raw and normalized store-and-forward flag of each request whose payload is a JSON object."""
    texts = parse_payloads(requests).filter(F.col("__obj"))
    raw = F.col("__raw_store_and_fwd_flag")
    flag = normalized_flag(raw)
    return texts.select("request_id", "received_at", raw.alias("raw_flag"), flag.alias("store_and_fwd_flag"),
                        flag.isNotNull().alias("flag_valid"))


def align_features(valid_requests: DataFrame, landmarks: DataFrame) -> DataFrame:
    """The model's 21 inputs in training order for valid requests (no target)."""
    feats = trip_features(valid_requests, landmarks, include_target=False)
    return feats.select("request_id", "received_at", *MODEL_INPUTS)


def aligned_requests(requests: DataFrame, landmarks: DataFrame) -> DataFrame:
    return align_features(checked_requests(requests).filter(F.col("valid")), landmarks)


def validity_by_day(checked: DataFrame) -> DataFrame:
    """Per arrival date: request rows, distinct request ids and invalid rows."""
    return checked.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("request_rows"),
        F.count_distinct("request_id").alias("distinct_requests"),
        F.sum((~F.col("valid")).cast("bigint")).alias("invalid_rows"),
    )
