"""Validation and cleaning of raw trip records.

The cleaning order matters and is kept exactly:

1. drop rows whose pickup or dropoff time is missing or unparseable;
2. on all remaining rows at once, drop every row whose ``id`` occurs more
   than once, and every row failing type coercion, domain rules or the
   city bounding box (a failing row still counts toward its id's
   repetition);
3. drop survivors whose distance or implied speed is implausible.

Uniqueness is decided by counting ids alone, so that whole rows are neither
sorted nor moved. The count combines map-side: an id repeated on a large share
of the rows (a placeholder id) never lands whole in one task. The repeated ids
are written once; few as they mostly are, they are sent to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripwise.functions.geo import haversine
from tripwise.functions.parsing import parse_decimal, parse_integral, parse_trip_time
from tripwise.session import materialize

RAW_COLUMNS = [
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "store_and_fwd_flag", "trip_duration",
]
TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
INTEGER_COLUMNS = ["vendor_id", "passenger_count", "trip_duration"]
COORDINATE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


@dataclass(frozen=True)
class TripRules:
    """Allowed domains of a clean trip; defaults are the city's published bounds."""

    vendors: tuple[int, ...] = (1, 2)
    min_passengers: int = 1
    max_passengers: int = 8
    min_duration_exclusive: int = 10
    max_duration: int = 7200
    lat_bounds: tuple[float, float] = (40.50, 40.92)
    lon_bounds: tuple[float, float] = (-74.25, -73.70)
    min_miles: float = 0.05
    max_miles: float = 50.0
    min_mph: float = 0.5
    max_mph: float = 80.0


DEFAULT_RULES = TripRules()


def _project(df: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])


def with_parsed_times(df: DataFrame) -> DataFrame:
    return _project(df, {c: parse_trip_time(F.col(c)) for c in TIME_COLUMNS})


def times_parsed(df: DataFrame) -> Column:
    return F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Rows whose two times both parse; the times become ``timestamp_ntz``."""
    return with_parsed_times(raw).filter(times_parsed(raw))


def with_coerced_types(df: DataFrame) -> DataFrame:
    """Typed declared columns, NULL where a value cannot be coerced."""
    repl = {c: parse_integral(F.col(c)) for c in INTEGER_COLUMNS}
    repl.update({c: parse_decimal(F.col(c)) for c in COORDINATE_COLUMNS})
    return _project(df, repl)


def types_ok() -> Column:
    cols = ["id", *INTEGER_COLUMNS, *COORDINATE_COLUMNS]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return ok


def domain_ok(rules: TripRules = DEFAULT_RULES) -> Column:
    return (
        F.col("vendor_id").isin(*rules.vendors)
        & F.col("passenger_count").between(rules.min_passengers, rules.max_passengers)
        & (F.col("trip_duration") > rules.min_duration_exclusive)
        & (F.col("trip_duration") <= rules.max_duration)
    )


def box_ok(rules: TripRules = DEFAULT_RULES) -> Column:
    (lat_lo, lat_hi), (lon_lo, lon_hi) = rules.lat_bounds, rules.lon_bounds
    return (
        F.col("pickup_latitude").between(lat_lo, lat_hi)
        & F.col("dropoff_latitude").between(lat_lo, lat_hi)
        & F.col("pickup_longitude").between(lon_lo, lon_hi)
        & F.col("dropoff_longitude").between(lon_lo, lon_hi)
    )


def with_motion(df: DataFrame) -> DataFrame:
    """Add ``__miles`` and ``__mph``; speed uses ``trip_duration``, never the timestamps."""
    miles = df.withColumn("__miles", haversine("pickup_latitude", "pickup_longitude",
                                               "dropoff_latitude", "dropoff_longitude"))
    return miles.withColumn("__mph", F.try_divide(F.col("__miles"), F.col("trip_duration") / F.lit(3600.0)))


def motion_ok(rules: TripRules = DEFAULT_RULES) -> Column:
    """Distance and implied speed are plausible; needs the columns of ``with_motion``."""
    return (
        (F.col("trip_duration") > 0)
        & F.col("__miles").between(rules.min_miles, rules.max_miles)
        & F.col("__mph").between(rules.min_mph, rules.max_mph)
    )


def coerce_types(raw: DataFrame) -> DataFrame:
    """Rows whose eight declared columns all coerce; times and flag stay text."""
    return with_coerced_types(raw).filter(types_ok())


def domain_rules(coerced: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return coerced.filter(domain_ok(rules))


def bounding_box(coerced: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return coerced.filter(box_ok(rules))


def plausible_motion(coerced: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return with_motion(coerced).filter(motion_ok(rules)).select(*coerced.columns)


def without_repeated_keys(df: DataFrame, counted: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose key does not occur more than once in ``counted``; NULL counts as a key.

    Only keys are shuffled, unless there are too many repeated ones to send them to every task.
    """
    repeated = counted.groupBy(F.col(key).alias("_repeated")).count().where("count > 1").select("_repeated")
    return df.join(materialize(repeated, "repeated_keys"), F.col(key).eqNullSafe(F.col("_repeated")), "left_anti")


def unique_ids(raw: DataFrame) -> DataFrame:
    """Raw rows whose id occurs in exactly one row (exact text comparison)."""
    return without_repeated_keys(raw, raw)


def clean_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Typed trips that survive every rule, in the cleaning order of the module docstring."""
    return observed_clean_trips(raw, rules, observe=False)[0]


@dataclass
class CleaningReport:
    """Input, kept and dropped row counts, filled in when the cleaned rows are computed."""

    observed_input: Observation | None
    observed_kept: Observation | None

    def counts(self) -> dict[str, int]:
        rows_in = self.observed_input.get["rows"]
        kept = self.observed_kept.get["rows"]
        return {"input": rows_in, "kept": kept, "dropped": rows_in - kept}


def observed_clean_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES,
                         observe: bool = True) -> tuple[DataFrame, CleaningReport]:
    """``clean_trips`` plus a report whose counts arrive with the job's own action.

    The counts are ``observe`` metrics: they ride on the job that computes the
    rows, so reporting adds no extra pass over the data.
    """
    obs_in = obs_out = None
    source = raw.select(*RAW_COLUMNS)
    if observe:
        obs_in = Observation()
        source = source.observe(obs_in, F.count(F.lit(1)).alias("rows"))
    unique = without_repeated_keys(parse_timestamps(source), parse_timestamps(raw.select(*RAW_COLUMNS)))
    ruled = with_coerced_types(unique).filter(types_ok() & domain_ok(rules) & box_ok(rules))
    clean = with_motion(ruled).filter(motion_ok(rules)).select(*ruled.columns)
    if observe:
        obs_out = Observation()
        clean = clean.observe(obs_out, F.count(F.lit(1)).alias("rows"))
    return clean, CleaningReport(obs_in, obs_out)


def cleaning_funnel(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows after each cleaning step and rows failing each rule, in two aggregates.

    Row flags are computed per row, combined per id (map-side), then summed;
    no row-level data is shuffled.
    """
    timed = with_motion(with_coerced_types(with_parsed_times(raw.select(*RAW_COLUMNS))))
    ts = times_parsed(timed)
    t_ok, d_ok, b_ok = types_ok(), domain_ok(rules), box_ok(rules)
    rules_ok = t_ok & d_ok & b_ok

    def flag(c: Column) -> Column:
        return F.sum(F.when(ts & F.coalesce(c, F.lit(False)), 1).otherwise(0))

    per_id = timed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.when(ts, 1).otherwise(0)).alias("n_ts"),
        flag(~t_ok).alias("f_types"),
        flag(t_ok & ~F.coalesce(d_ok, F.lit(False))).alias("f_domain"),
        flag(t_ok & ~F.coalesce(b_ok, F.lit(False))).alias("f_box"),
        flag(rules_ok).alias("p_rules"),
        flag(rules_ok & motion_ok(rules)).alias("p_motion"),
    )
    once = F.col("n_ts") == 1
    totals = per_id.agg(
        F.sum("n_all").alias("input"),
        F.sum("n_ts").alias("after_timestamps"),
        F.sum(F.when(once, F.col("p_rules")).otherwise(0)).alias("after_rules"),
        F.sum(F.when(once, F.col("p_motion")).otherwise(0)).alias("after_motion"),
        F.sum(F.when(F.col("n_ts") > 1, F.col("n_ts")).otherwise(0)).alias("fail_unique_id"),
        F.sum("f_types").alias("fail_types"),
        F.sum("f_domain").alias("fail_domain"),
        F.sum("f_box").alias("fail_box"),
    )
    stages = ["input", "after_timestamps", "after_rules", "after_motion",
              "fail_unique_id", "fail_types", "fail_domain", "fail_box"]
    stacked = ", ".join(f"'{s}', coalesce(`{s}`, 0L)" for s in stages)
    return totals.selectExpr(f"stack({len(stages)}, {stacked}) as (stage, rows)")


def quarantined_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Every row that ``clean_trips`` drops, as it came, with all ``reasons`` that apply.

    ``timestamps`` stands alone, as no other rule judges such a row. Otherwise
    ``unique_id``, ``types``, ``domain`` and ``box`` are listed in this order,
    the last two only for rows of the right types, and ``motion`` only where
    nothing else is wrong. Repeated rows stay as often as they occur: only
    the repeated ids are grouped, and a hot id's rows may be split in the join.
    """
    source = raw.select(*RAW_COLUMNS)
    timed = with_motion(with_coerced_types(with_parsed_times(source.select(F.struct(*RAW_COLUMNS).alias("raw"), *RAW_COLUMNS))))
    holds = lambda rule: F.coalesce(rule, F.lit(False))
    typed = types_ok()
    judged = timed.select(
        "raw", times_parsed(timed).alias("timed"), holds(motion_ok(rules)).alias("moves"),
        F.array_compact(F.array(
            F.when(~typed, "types"), F.when(typed & ~holds(domain_ok(rules)), "domain"), F.when(typed & ~holds(box_ok(rules)), "box"))).alias("broken"))
    repeated = parse_timestamps(source).groupBy("id").count().where("count > 1").select(F.col("id").alias("repeated"), F.lit(True).alias("again"))
    joined = judged.join(repeated, F.col("raw.id").eqNullSafe(F.col("repeated")), "left")
    found = F.when(F.col("again"), F.concat(F.array(F.lit("unique_id")), "broken")).otherwise(F.col("broken"))
    reasons = (F.when(~F.col("timed"), F.array(F.lit("timestamps")))
               .when((F.size(found) == 0) & ~F.col("moves"), F.array(F.lit("motion"))).otherwise(found))
    return joined.select("raw.*", reasons.alias("reasons")).where(F.size("reasons") > 0)
