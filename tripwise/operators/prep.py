"""Preprocessing statistics learned from training rows, emitted as pipeline stages.

Statistics (median fills, modes, centre and scale, categories) are computed
with distributed aggregates; only they reach the driver. They become built-in
pipeline stages, so a saved ``PipelineModel`` runs unchanged on batches and
streams. Categories are indexed and one-hot encoded as sparse vectors, however
many there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.ordering import with_positions
from tripwise.operators.quantiles import approx_quantiles, column_quantiles
from tripwise.sources.parquet import CATEGORICAL_INPUTS, NUMERIC_INPUTS


def _numeric_long(train: DataFrame, numeric: list[str]) -> DataFrame:
    cast = train.select(*[F.col(c).cast("double").alias(c) for c in numeric])
    long = cast.unpivot([], numeric, "feature", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def median_fills(train: DataFrame, numeric: list[str] = NUMERIC_INPUTS, approx: bool = False,
                 accuracy: int = 10_000) -> DataFrame:
    """``feature, fill_value``: the interpolated median of each column's non-NULL, non-NaN values."""
    if approx:
        q = approx_quantiles(_numeric_long(train, numeric), "value", [0.5], ["feature"], accuracy)
    else:
        q = column_quantiles(train, numeric, [0.5])
    order = train.sparkSession.createDataFrame([(i, c) for i, c in enumerate(numeric)], "_pos int, feature string")
    return order.join(q.select("feature", F.col("quantile").alias("fill_value")), "feature", "left") \
        .orderBy("_pos").select("feature", "fill_value")


def _sort_key(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    return F.col(c).cast("double") if isinstance(dtype, T.NumericType) else F.col(c)


def mode_fills(train: DataFrame, categorical: list[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """``feature, fill_value``: most frequent non-NULL value as text; ties to the smallest value."""
    parts = []
    for c in categorical:
        counts = train.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        best = counts.agg(F.min_by(F.col(c).cast("string"), F.struct(-F.col("_n"), _sort_key(train, c))).alias("fill_value"))
        parts.append(best.select(F.lit(c).alias("feature"), "fill_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impute(df: DataFrame, numeric_fills: dict[str, float], categorical_fills: dict[str, str]) -> DataFrame:
    """Replace NULL and NaN by the learned fills (categoricals become text)."""
    repl = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(v)), F.lit(v)) for c, v in numeric_fills.items()}
    repl.update({c: F.coalesce(F.col(c).cast("string"), F.lit(v)) for c, v in categorical_fills.items()})
    return df.withColumns(repl)


def scaling(imputed: DataFrame, numeric: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """``feature, mean, std, scale``: column mean, population std, and std (1 when 0)."""
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = imputed.agg(*aggs)
    stacked = ", ".join(f"'{c}', m{i}, s{i}" for i, c in enumerate(numeric))
    long = row.selectExpr(f"stack({len(numeric)}, {stacked}) as (feature, mean, std)")
    return long.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def categories(imputed: DataFrame, train: DataFrame, categorical: list[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """``feature, position, category``: distinct training values per input, ascending from 0."""
    parts = []
    for c in categorical:
        distinct = imputed.select(F.col(c).alias("category"), _sort_key(train, c).alias("_k")).distinct()
        parts.append(with_positions(distinct, ["_k"]).select(
            F.lit(c).alias("feature"), (F.col("position") - 1).alias("position"), "category"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _text_literal(value: str) -> str:
    """A SQL expression for any text, safe for quotes, tabs and commas."""
    return f"decode(unhex('{value.encode('utf-8').hex().upper()}'), 'UTF-8')" if value else "''"


def _double_literal(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


@dataclass
class PrepStats:
    """Fitted preprocessing statistics of one training set."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    modes: dict[str, str]
    levels: dict[str, list[str]]
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    def stages(self, scale_numeric: bool, features_col: str = "features", full_rank: bool = False) -> list:
        """Imputation, one-hot (and optional standardizing) stages ending in a VectorAssembler.

        ``full_rank`` drops each block's first level and constant numeric inputs,
        giving a design matrix of full rank (for an exact least-squares solve)
        with the same column space as the full encoding.
        """
        imp = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), {_double_literal(self.medians[c])}), "
               f"{_double_literal(self.medians[c])}) AS `imp__{c}`" for c in self.numeric]
        imp += [f"coalesce(CAST(`{c}` AS STRING), {_text_literal(self.modes[c])}) AS `cat__{c}`" for c in self.categorical]
        stages = [SQLTransformer(statement=f"SELECT *, {', '.join(imp)} FROM __THIS__")]
        numeric = [c for c in self.numeric if not (full_rank and self.scales.get(c) == 1.0 and self.stds.get(c) == 0)]
        inputs = [f"imp__{c}" for c in numeric]
        if scale_numeric:
            scaled = [f"(`imp__{c}` - {_double_literal(self.means[c])}) / {_double_literal(self.scales[c])} AS `std__{c}`"
                      for c in numeric]
            stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"))
            inputs = [f"std__{c}" for c in numeric]
        for c in self.categorical:
            # A value without an index of its own, such as one never seen, gets a block of zeros.
            indexed = self.levels[c][1:] if full_rank else self.levels[c]
            if indexed:
                stages.append(StringIndexerModel.from_labels(indexed, f"cat__{c}", f"ix__{c}", "keep"))
                stages.append(OneHotEncoder(inputCol=f"ix__{c}", outputCol=f"oh__{c}", dropLast=True))
                inputs.append(f"oh__{c}")
        stages.append(VectorAssembler(inputCols=inputs, outputCol=features_col, handleInvalid="keep"))
        return stages

    def unseen_adjustment(self, coefficients: list[float]) -> str:
        """SQL term re-centring each one-hot block of a full-rank linear fit.

        The minimum-norm solution of the full encoding has block effects that
        sum to zero, so a value never seen in training gets the block's mean
        effect; a seen value keeps its fitted prediction. The blocks are the
        last of the ``coefficients``.
        """
        terms, at = ["0.0D"], len(coefficients) - sum(max(len(v) - 1, 0) for v in self.levels.values())
        for c in self.categorical:
            size = len(self.levels[c]) - 1
            if size > 0:
                mean = sum(coefficients[at:at + size]) / (size + 1)
                terms.append(f"(CASE WHEN `ix__{c}` < {size} OR `cat__{c}` = {_text_literal(self.levels[c][0])} "
                             f"THEN 0.0D ELSE {_double_literal(mean)} END)")
                at += size
        return " + ".join(terms)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.levels.values())


def fit_prep_stats(train: DataFrame, numeric: list[str] = NUMERIC_INPUTS,
                   categorical: list[str] = CATEGORICAL_INPUTS, approx_medians: bool = False) -> PrepStats:
    """Learn every preprocessing statistic from ``train`` (a few small aggregates)."""
    medians = {r["feature"]: r["fill_value"] for r in median_fills(train, numeric, approx_medians).collect()}
    modes = {r["feature"]: r["fill_value"] for r in mode_fills(train, categorical).collect()}
    imputed = impute(train.select(*numeric, *categorical), medians, modes)
    scale_rows = scaling(imputed, numeric).collect()
    cats = categories(imputed, train, categorical).collect()
    levels = {c: [r["category"] for r in sorted((r for r in cats if r["feature"] == c), key=lambda r: r["position"])]
              for c in categorical}
    return PrepStats(numeric, categorical, medians, modes, levels,
                     {r["feature"]: r["mean"] for r in scale_rows}, {r["feature"]: r["scale"] for r in scale_rows},
                     {r["feature"]: r["std"] for r in scale_rows})


def encode(df: DataFrame, stats: PrepStats, scale_numeric: bool = False) -> DataFrame:
    """Apply the fitted stages; adds the assembled ``features`` vector."""
    return Pipeline(stages=stats.stages(scale_numeric)).fit(df).transform(df)
