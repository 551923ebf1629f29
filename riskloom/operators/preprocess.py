"""Fitted preprocessing: scaling, rare-level folding and one-hot encoding, as Spark ML stages.

``Preprocessor`` is an Estimator: ``fit`` computes the training statistics in one
aggregation (means, population deviations or ranges; level counts) and returns a
``PreprocessorModel``, whose ``transform`` is a pure projection (no shuffle) that
adds the design columns ``num__<col>`` and ``cat__<col>_<level>``; ``design_long``
emits one row per (key, feature) and ``design_vector`` one ML vector per row.
Only the bounded statistics and vocabularies live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INFREQUENT = "infrequent"


class PooledLevel(str):
    """The name of the level that rare levels fold into, told apart from a real level of the same name."""


SCALERS = ("standard", "minmax")


def fit_scaler(df: DataFrame, columns: list[str], scaler: str = "standard") -> dict[str, tuple[float, float]]:
    """Per column (shift, scale): mean and population std, or min and range. A zero scale maps to 0."""
    if scaler not in SCALERS:
        raise ValueError(f"unknown scaler {scaler!r}; expected one of {SCALERS}")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        if scaler == "standard":
            aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"b{i}")]
        else:
            aggs += [F.min(x).alias(f"a{i}"), (F.max(x) - F.min(x)).alias(f"b{i}")]
    row = df.agg(*aggs).first() if aggs else None
    return {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(columns)}


def scaled(col: str, shift: float | None, scale: float | None) -> Column:
    x = F.col(col).cast("double")
    if shift is None or scale is None or scale == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(shift))) / F.lit(float(scale))


def fit_vocabulary(df: DataFrame, columns: list[str], min_frequency: float | None = None) -> dict[str, list[str]]:
    """Sorted levels per column on ``df``; with ``min_frequency`` rare levels fold into 'infrequent'.

    ``min_frequency`` below 1 is a share of the rows, otherwise a count. Level
    counts come from one group-by over (column, level); only vocabularies reach
    the driver.
    """
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]))
    ).filter(F.col("level").isNotNull())
    counts = pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")).collect()
    if min_frequency is not None:
        total = df.count()
        cut = min_frequency * total if min_frequency < 1 else min_frequency
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    rare: dict[str, bool] = {c: False for c in columns}
    for r in counts:
        if min_frequency is None or r["n"] >= cut:
            vocab[r["column_name"]].append(r["level"])
        else:
            rare[r["column_name"]] = True
    out = {}
    for c in columns:
        levels = sorted(vocab[c])
        if rare[c]:
            levels = [lv for lv in levels if lv != INFREQUENT] + [PooledLevel(INFREQUENT)]
        out[c] = levels
    return out


def folded(col: str, levels: list[str]) -> Column:
    """The value if it is a kept level; otherwise 'infrequent' when that level exists, else null."""
    kept = [lv for lv in levels if not isinstance(lv, PooledLevel)]
    x = F.col(col).cast("string")
    other = F.lit(INFREQUENT) if len(kept) < len(levels) else F.lit(None).cast("string")
    return F.when(x.isin(kept), x).otherwise(other) if kept else other


def one_hot(col: str, levels: list[str]) -> list[tuple[str, Column]]:
    f = folded(col, levels)
    return [(level, F.when(f == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))) for level in levels]


def one_hot_long(df: DataFrame, train: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """One row per (kept columns, column, level that ``train`` has there): 1.0 if the row holds this level, else 0.0.

    The levels are a table that is sent to all tasks, so the plan stays the same however many there are.
    """
    own = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_own")) for c in columns]))
    levels = train.select(own).filter(F.col("_own").isNotNull()).distinct().withColumnRenamed("_own", "level")
    held = F.coalesce((F.col("_own") == F.col("level")).cast("double"), F.lit(0.0))
    return df.select(*keep, own).join(F.broadcast(levels), "column_name").select(*keep, "column_name", "level", held.alias("value"))


class Preprocessor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Scale numeric columns and one-hot encode categoricals, fitted on the rows given to ``fit``."""

    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns", TypeConverters.toListString)
    scaler = Param(Params._dummy(), "scaler", "standard or minmax", TypeConverters.toString)
    minFrequency = Param(Params._dummy(), "minFrequency", "rare-level cut (share or count)", TypeConverters.toFloat)

    def __init__(self, numericCols=None, categoricalCols=None, scaler="standard", minFrequency=None):
        super().__init__()
        if scaler not in SCALERS:
            raise ValueError(f"unknown scaler {scaler!r}; expected one of {SCALERS}")
        self._setDefault(numericCols=[], categoricalCols=[], scaler="standard")
        self._set(numericCols=numericCols or [], categoricalCols=categoricalCols or [], scaler=scaler)
        if minFrequency is not None:
            self._set(minFrequency=minFrequency)

    def _fit(self, df: DataFrame) -> "PreprocessorModel":
        num = self.getOrDefault("numericCols")
        cat = self.getOrDefault("categoricalCols")
        mf = self.getOrDefault("minFrequency") if self.isSet("minFrequency") else None
        stats = fit_scaler(df, num, self.getOrDefault("scaler")) if num else {}
        vocab = fit_vocabulary(df, cat, mf) if cat else {}
        return PreprocessorModel(num, cat, stats, vocab)


class PreprocessorModel(Model):
    """Fitted statistics and vocabularies; ``transform`` adds the design columns."""

    def __init__(self, numeric=None, categorical=None, stats=None, vocab=None):
        super().__init__()
        self.numeric = numeric or []
        self.categorical = categorical or []
        self.stats = stats or {}
        self.vocab = vocab or {}

    def design_columns(self) -> list[tuple[str, Column]]:
        cols = [(f"num__{c}", scaled(c, *self.stats[c])) for c in self.numeric]
        for c in self.categorical:
            cols += [(f"cat__{c}_{level}", expr) for level, expr in one_hot(c, self.vocab[c])]
        return cols

    @property
    def feature_names(self) -> list[str]:
        return [name for name, _ in self.design_columns()]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[expr.alias(name) for name, expr in self.design_columns()])

    def design_long(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """One row per (kept columns, design feature) with its ``value`` and, in the units of ``df``, its ``raw_value``."""
        raw = {f"num__{c}": F.col(c) for c in self.numeric}
        structs = [F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("value"),
                            raw.get(name, expr).cast("double").alias("raw_value")) for name, expr in self.design_columns()]
        return df.select(*keep, F.inline(F.array(*structs)))

    def design_vector(self, df: DataFrame, keep: list[str], out: str = "features") -> DataFrame:
        """Kept columns plus the design as one ML vector column (for MLlib estimators)."""
        from pyspark.ml.functions import array_to_vector

        arr = F.array(*[expr.cast("double") for _, expr in self.design_columns()])
        return df.select(*keep, array_to_vector(arr).alias(out))

    def state(self, spark: SparkSession) -> DataFrame:
        """The fitted statistics and levels as a small table, from which ``restored`` builds an equal model."""
        rows = [(c, i, "numeric", *self.stats[c], None, False) for i, c in enumerate(self.numeric)]
        for i, c in enumerate(self.categorical):
            rows.append((c, i, "categorical", None, None, None, False))
            rows += [(c, k, "level", None, None, str(level), isinstance(level, PooledLevel)) for k, level in enumerate(self.vocab[c])]
        return spark.createDataFrame(
            rows, "column_name string, place int, kind string, shift double, scale double, level string, pooled boolean")

    @classmethod
    def restored(cls, state: DataFrame) -> "PreprocessorModel":
        rows = sorted(state.collect(), key=lambda r: r["place"])
        numeric, categorical = ([r["column_name"] for r in rows if r["kind"] == k] for k in ("numeric", "categorical"))
        stats = {r["column_name"]: (r["shift"], r["scale"]) for r in rows if r["kind"] == "numeric"}
        vocab = {c: [PooledLevel(r["level"]) if r["pooled"] else r["level"] for r in rows
                     if r["kind"] == "level" and r["column_name"] == c] for c in categorical}
        return cls(numeric, categorical, stats, vocab)
