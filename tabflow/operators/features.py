"""Feature preparation: category ranks, one-hot slots, assembly, scaling, PCA, splits.

Encodings are fitted with one distributed aggregate, and every slot keeps a
readable name such as ``'Sex=male'``.  Few slots are applied as plain column
expressions; model input is made of sparse vectors, in which a category costs one
lookup however many there are, and which are scaled and projected as they are.
Only model-sized values reach the Spark driver: one name, mean and deviation for each
coefficient, and loadings.  Columns with too many values for that are hashed.  To
encode without a model, :func:`with_ranks` joins the ranks, and nothing is gathered.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col, key_hash
from tabflow.operators.relational import number_within


# --------------------------------------------------------------------------
# Category ranking
# --------------------------------------------------------------------------

def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every distinct non-NULL value of each column.

    The columns are unpivoted and counted in one aggregate; partial counts
    are combined on the map side, so the shuffle carries one row per
    distinct value per partition, whatever the skew of the values.
    """
    names = list(cols)
    stacked = df.select(*[col(c).cast("string").alias(c) for c in names]).unpivot(
        ids=[], values=names, variableColumnName="column_name", valueColumnName="value"
    )
    return (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n, idx)``: values numbered by falling frequency.

    ``idx`` is 0 for the most frequent value of a column; ties are broken by
    the code-point order of the text.  NULLs get no index.  The numbering
    runs over the counted values, range-partitioned across tasks, so no
    task holds all of a column's values however many there are.
    """
    return number_within(category_counts(df, cols), "column_name",
                         [F.col("n").desc(), F.col("value").asc()])


def _rank(counted: list[tuple[int, str]]) -> list[str]:
    """Values by falling count, ties by code point (Python orders text by code point)."""
    return [v for _, v in sorted(counted, key=lambda t: (-t[0], t[1]))]


def with_ranks(df: DataFrame, ranks: DataFrame, cols: Sequence[str], prefix: str = "rank_") -> DataFrame:
    """Add ``<prefix><column>``: the rank of each column's value, NULL where it has none.

    ``ranks`` comes from :func:`category_ranks`.  It is joined, so columns may
    have any number of values; Spark broadcasts it where it is small.
    """
    for c in cols:
        own = ranks.filter(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("idx").alias(prefix + c))
        df = df.join(own, col(c).cast("string") == F.col("_value"), "left").drop("_value")
    return df


def category_totals(ranks: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Number of values of each column."""
    found = {r.column_name: r.k for r in ranks.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()}
    return {c: found.get(c, 0) for c in cols}


def rank_slots(rank: Column, k: int) -> Column:
    """One-hot array of a rank among ``k`` values: ``k - 1`` slots, the last rank and NULL all zeros."""
    if k < 2:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(k - 2)),
                       lambda i: F.when(i == rank, 1.0).otherwise(0.0))


def _vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    # A model keeps a coefficient for each value on the Spark driver, and so its name.
    counted: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in category_counts(df, cols).collect():
        counted[r.column_name].append((r.n, r.value))
    return {c: _rank(v) for c, v in counted.items()}


# --------------------------------------------------------------------------
# One-hot encoding
# --------------------------------------------------------------------------

@dataclass
class OneHotEncoding:
    """Fitted one-hot encoding: per column, its values in rank order.

    A column with ``k`` values gets ``k - 1`` slots; slot ``i`` is 1.0 for
    the value of rank ``i``.  The least frequent value, NULL and values not
    seen when fitting are all zeros, and a column with a single value gets
    no slot at all.
    """

    vocab: dict[str, list[str]]
    drop_last: bool = True
    invalid: str = "keep"

    def values(self, column: str) -> list[str]:
        v = self.vocab[column]
        return v[:-1] if self.drop_last else v

    def slot_names(self, column: str) -> list[str]:
        return [f"{column}={v}" for v in self.values(column)]

    def _checked(self, column: str) -> Column:
        """The column as text; with ``invalid='error'`` NULL or unseen values fail."""
        c = col(column).cast("string")
        if self.invalid == "keep":
            return c
        if self.invalid != "error":
            raise ValueError("invalid must be 'keep' or 'error'")
        known = c.isin(*self.vocab[column]) if self.vocab[column] else F.lit(False)
        message = F.concat(F.lit(f"value not seen when fitting {column}: "),
                           F.coalesce(c, F.lit("NULL")))
        return F.when(known, c).otherwise(F.raise_error(message).cast("string"))

    def slots(self, column: str) -> list[Column]:
        c = self._checked(column)
        return [F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in self.values(column)]

    def index(self, column: str) -> Column:
        """Ordinal rank of the value as a double; NULL for NULL or unseen values."""
        if not self.vocab[column]:
            return F.lit(None).cast("double")
        mapping = F.create_map(*[x for i, v in enumerate(self.vocab[column])
                                 for x in (F.lit(v), F.lit(float(i)))])
        return F.try_element_at(mapping, self._checked(column))

    def array(self, column: str) -> Column:
        """The slots of one column as ``array<double>`` (empty for one value)."""
        slots = self.slots(column)
        return F.array(*slots) if slots else F.array().cast("array<double>")


def fit_one_hot(df: DataFrame, cols: Sequence[str], drop_last: bool = True,
                invalid: str = "keep") -> OneHotEncoding:
    """Rank the values of ``cols`` on ``df`` and return the encoding.

    ``invalid='keep'`` encodes NULL and unseen values as all zeros (index
    NULL); ``invalid='error'`` makes them fail the job that applies it.
    """
    return OneHotEncoding(_vocabularies(df, cols), drop_last, invalid)


# --------------------------------------------------------------------------
# Assembly
# --------------------------------------------------------------------------

@dataclass
class FeatureSpec:
    """Ordered feature slots: a name and a double-valued expression each."""

    names: list[str] = field(default_factory=list)
    exprs: list[Column] = field(default_factory=list)
    numeric_columns: list[str] = field(default_factory=list)

    def add(self, name: str, expr: Column) -> "FeatureSpec":
        self.names.append(name)
        self.exprs.append(expr.cast("double"))
        return self

    def add_numeric(self, *cols: str) -> "FeatureSpec":
        for c in cols:
            self.add(c, col(c))
            self.numeric_columns.append(c)
        return self

    def add_one_hot(self, enc: OneHotEncoding, column: str) -> "FeatureSpec":
        for name, expr in zip(enc.slot_names(column), enc.slots(column)):
            self.add(name, expr)
        return self

    def array(self) -> Column:
        if not self.exprs:
            return F.array().cast("array<double>")
        return F.array(*self.exprs)

    def vector(self) -> Column:
        return array_to_vector(self.array())


def require_numeric(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail early, naming them, if feature columns are not numeric.

    A single placeholder such as ``'?'`` makes a whole CSV column text;
    read it with ``null_value`` (and drop the incomplete rows) instead.
    """
    from pyspark.sql import types as T

    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType, T.BooleanType)
    bad = [f"{c} ({df.schema[c].dataType.simpleString()})" for c in cols
           if not isinstance(df.schema[c].dataType, numeric)]
    if bad:
        raise TypeError("numeric feature columns hold other types: " + ", ".join(bad))


def prepare(df: DataFrame, spec: FeatureSpec, label: Column | None = None,
            keep: Sequence[str | Column] = ()) -> DataFrame:
    """Model input: the ``keep`` columns, a double ``label`` and vector ``features``."""
    require_numeric(df, spec.numeric_columns)
    out = [col(k) if isinstance(k, str) else k for k in keep]
    if label is not None:
        out.append(label.cast("double").alias("label"))
    out.append(spec.vector().alias("features"))
    return df.select(*out)


def assemble(cols: Sequence[str]) -> Column:
    """Array of doubles holding the named columns in order."""
    return FeatureSpec().add_numeric(*cols).array()


# --------------------------------------------------------------------------
# Standardisation
# --------------------------------------------------------------------------

@dataclass
class Standardizer:
    """Per-slot mean and sample standard deviation fitted on some rows."""

    names: list[str]
    means: list[float | None]
    stds: list[float | None]

    def columns(self, exprs: Sequence[Column]) -> list[Column]:
        """``(x - mean) / sd`` per slot; 0.0 for a constant slot; NULL stays NULL."""
        out = []
        for e, m, s in zip(exprs, self.means, self.stds):
            x = e.cast("double")
            if m is None:
                out.append(F.lit(None).cast("double"))
            elif not s:
                out.append(F.when(x.isNotNull(), F.lit(0.0)))
            else:
                out.append((x - F.lit(m)) / F.lit(s))
        return out


def fit_standardizer(df: DataFrame, names: Sequence[str], exprs: Sequence[Column]) -> Standardizer:
    """Fit means and sample deviations of the slot expressions in one pass."""
    aggs = []
    for i, e in enumerate(exprs):
        x = e.cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = len(exprs)
    return Standardizer(list(names), [row[f"m{i}"] for i in range(n)],
                        [row[f"s{i}"] for i in range(n)])


def fit_encoding_and_scaler(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
                            ) -> tuple[OneHotEncoding, Standardizer, FeatureSpec]:
    """Vocabularies and slot moments of numeric-then-one-hot features in one pass.

    Every row is expanded into one ``(column, value, x)`` row per input
    column and aggregated by ``(column, value)``: categorical columns give
    value counts, numeric columns one group holding the mean and sample
    deviation of ``x``.  A one-hot slot's moments follow exactly from the
    counts (mean ``p = n_v / N``, sample variance ``N / (N - 1) p (1 - p)``),
    so no second pass over the table is needed.  Returns the encoding, the
    standardizer of every slot and the unscaled slots.
    """
    parts = [F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"),
                      F.lit(None).cast("double").alias("x")) for c in categorical]
    parts += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"),
                       col(c).cast("double").alias("x")) for c in numeric]
    groups = df.select(F.inline(F.array(*parts))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))
    rows = groups.collect()  # a row for each slot of the model, and one per column
    totals: dict[str, int] = {}
    values: dict[str, list] = {c: [] for c in categorical}
    moments: dict[str, tuple] = {}
    for r in rows:
        totals[r.column_name] = totals.get(r.column_name, 0) + r.n
        if r.column_name in values:
            if r.value is not None:
                values[r.column_name].append((r.n, r.value))
        else:
            moments[r.column_name] = (r.mean, r.sd)
    ordered = {c: sorted(v, key=lambda t: (-t[0], t[1])) for c, v in values.items()}
    enc = OneHotEncoding({c: [v for _, v in vals] for c, vals in ordered.items()})
    spec = FeatureSpec().add_numeric(*numeric)
    means = [moments.get(c, (None, None))[0] for c in numeric]
    sds = [moments.get(c, (None, None))[1] for c in numeric]
    for c in categorical:
        spec.add_one_hot(enc, c)
        total = totals.get(c, 0)
        for n, _ in ordered[c][:len(enc.values(c))]:
            p = n / total
            means.append(p)
            sds.append(math.sqrt(total / (total - 1) * p * (1 - p)) if total > 1 else None)
    return enc, Standardizer(list(spec.names), means, sds), spec


# --------------------------------------------------------------------------
# Principal components
# --------------------------------------------------------------------------

@dataclass
class Components:
    """Top principal components: loadings (slots x k) and explained shares."""

    names: list[str]
    loadings: np.ndarray
    explained: list[float]

    def table(self, spark) -> DataFrame:
        """``(component, feature, loading, explained)``, one row per cell."""
        rows = [(j + 1, name, float(self.loadings[i, j]), float(self.explained[j]))
                for j in range(self.loadings.shape[1]) for i, name in enumerate(self.names)]
        return spark.createDataFrame(
            rows, "component int, feature string, loading double, explained double")


def fit_pca(df: DataFrame, names: Sequence[str], k: int = 4) -> Components:
    """Top ``k`` principal components of the ``features`` vectors of ``df``.

    The executors sum the products of each row's nonzero slots, and the sum is
    corrected by the means afterwards, so sparse rows stay sparse.  The covariance
    matrix (slots x slots, a model-sized value) is decomposed on the Spark driver.
    Signs are made repeatable: in each component the loading of largest magnitude is
    positive.
    """
    from pyspark.ml.feature import PCA

    vectors = df.select("features").persist(StorageLevel.MEMORY_AND_DISK)  # the fit reads them several times
    try:
        model = PCA(k=k, inputCol="features", outputCol="pca").fit(vectors)
    finally:
        vectors.unpersist()
    loadings = model.pc.toArray().copy()
    for j in range(loadings.shape[1]):
        i = int(np.argmax(np.abs(loadings[:, j])))
        if loadings[i, j] < 0:
            loadings[:, j] = -loadings[:, j]
    return Components(list(names), loadings, [float(v) for v in model.explainedVariance])


def _projected(df: DataFrame, comps: Components) -> DataFrame:
    """Multiply the ``features`` vectors by the loadings."""
    from pyspark.ml.common import _py2java
    from pyspark.ml.feature import PCAModel
    from pyspark.ml.linalg import DenseMatrix, Vectors

    sc, jvm = df.sparkSession.sparkContext, df.sparkSession._jvm
    loadings = DenseMatrix(*comps.loadings.shape, comps.loadings.ravel(order="F"))
    model = PCAModel(jvm.org.apache.spark.ml.feature.PCAModel(
        jvm.org.apache.spark.ml.util.Identifiable.randomUID("pca"), _py2java(sc, loadings),
        _py2java(sc, Vectors.dense(comps.explained))))
    model._set(k=comps.loadings.shape[1])
    projected = model.setInputCol("features").setOutputCol("_projected").transform(df)
    return projected.drop("features").withColumnRenamed("_projected", "features")


# --------------------------------------------------------------------------
# Fitted feature stages
# --------------------------------------------------------------------------

@dataclass
class FittedFeatures:
    """Feature stages fitted on one table, replayable on any other.

    ``names`` lists the final slots (after scaling and projection when those
    stages were fitted).  The first slots are those of the ``numeric`` columns, then
    come the categories in ``encoding``.
    """

    names: list[str]
    numeric: Sequence[str] = ()
    encoding: OneHotEncoding | None = None
    scaler: Standardizer | None = None
    components: Components | None = None
    shift: bool = True  # subtract the means when scaling

    def transform(self, df: DataFrame, label: Column | None = None,
                  keep: Sequence[str | Column] = ()) -> DataFrame:
        """Model input for ``df``: ``keep`` columns, ``label`` and ``features``.

        The slots are assembled by ``VectorAssembler``, which stores each row
        sparse or dense, whichever is smaller.  A categorical value is looked up
        once per row, in a hash table of the fitted ranks, and becomes a sparse
        one-hot vector, so neither the plan nor the cost of a row grows with the
        number of categories.  Scaling only changes the nonzero slots; the means
        of the others are subtracted after the projection.
        """
        from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexerModel, VectorAssembler
        from pyspark.ml.linalg import Vectors

        out = [col(k) if isinstance(k, str) else k for k in keep]
        if label is not None:
            out.append(label.cast("double").alias("label"))
        coded = [c for c in (self.encoding.vocab if self.encoding else ()) if self.encoding.values(c)]
        inputs = [f"__part{i}" for i in range(len(self.numeric) + len(coded))]
        numbers, slots = inputs[:len(self.numeric)], inputs[len(self.numeric):]
        centres = self.scaler.means[:len(numbers)] if self.scaler else [0.0] * len(numbers)
        wide = df.select(
            *out, *[(col(c).cast("double") - F.lit(m or 0.0)).alias(name) for name, c, m in zip(numbers, self.numeric, centres)],
            *[col(c).cast("string").alias(f"{name}_value") for name, c in zip(slots, coded)])
        if coded:
            vocab = [self.encoding.vocab[c] for c in coded]
            ranks = [f"{name}_rank" for name in slots]
            wide = StringIndexerModel.from_arrays_of_labels(
                vocab, inputCols=[f"{name}_value" for name in slots], outputCols=ranks,
                handleInvalid="keep").transform(wide)
            # NULL and unseen values fare as the last rank, which the encoder drops.
            last = {rank: len(values) - 1.0 for rank, values in zip(ranks, vocab)}
            wide = wide.withColumns({rank: F.least(F.col(rank), F.lit(k)) for rank, k in last.items()})
            sizes = df.sparkSession.createDataFrame([tuple(last.values())], ", ".join(f"{r} double" for r in ranks))
            wide = OneHotEncoder(inputCols=ranks, outputCols=slots).fit(sizes).transform(wide)
        if not inputs:
            return wide.withColumn("features", array_to_vector(F.array().cast("array<double>")))
        made = VectorAssembler(inputCols=inputs, outputCol="features").transform(wide)
        made = made.select(*[c for c in made.columns if not c.startswith("__part")])
        if self.scaler:
            weights = np.array([1 / s if s else 0.0 for s in self.scaler.stds])
            made = ElementwiseProduct(inputCol="features", outputCol="_scaled", scalingVec=Vectors.dense(weights)).transform(made)
            made = made.drop("features").withColumnRenamed("_scaled", "features")
            unseen = np.array([m or 0.0 for m in self.scaler.means]) * weights  # what the means make of an empty slot
            unseen[:len(numbers)] = 0
        if self.components:
            made = _projected(made, self.components)
        if self.scaler and self.shift:
            missing = unseen @ self.components.loadings if self.components else unseen
            made = made.withColumn("features", array_to_vector(
                F.zip_with(vector_to_array("features"), F.lit(missing), lambda x, m: x - m)))
        return made


@dataclass
class FeaturePipeline:
    """Numeric columns, then one-hot categories, optionally scaled and projected.

    ``fit`` learns every stage from one table (vocabularies, means and
    deviations, components) with distributed aggregates; the result applies
    them to other tables, so a model fitted on a training part can be replayed
    on a test part without leaking it.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    standardize: bool = False
    components: int | None = None

    def fit(self, df: DataFrame) -> FittedFeatures:
        require_numeric(df, self.numeric)
        enc = scaler = None
        if self.standardize:
            enc, scaler, _ = fit_encoding_and_scaler(df, self.numeric, self.categorical)
        elif self.categorical:
            enc = fit_one_hot(df, self.categorical)
        fitted = self._fitted(enc, scaler, None)
        if not self.components:
            return fitted
        slots = replace(fitted, shift=False).transform(df)  # a shift doesn't change a covariance
        return self._fitted(enc, scaler, fit_pca(slots, fitted.names, self.components))

    def _fitted(self, enc: OneHotEncoding | None, scaler: Standardizer | None,
                comps: Components | None) -> FittedFeatures:
        """The features from their fitted stages."""
        names = [*self.numeric, *[n for c in self.categorical for n in enc.slot_names(c)]]
        if comps is not None:
            names = [f"pc{j + 1}" for j in range(comps.loadings.shape[1])]
        return FittedFeatures(names, self.numeric, enc, scaler, comps)

    def save(self, spark: SparkSession, fitted: FittedFeatures, path: str) -> str:
        """Write standardised features that this pipeline fitted; fails if ``path`` exists."""
        comps = fitted.components
        state = {
            "vocab": fitted.encoding.vocab, "scaler": asdict(fitted.scaler),
            "components": comps and {"names": comps.names, "loadings": comps.loadings.tolist(),
                                     "explained": comps.explained},
        }
        spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(path)
        return path

    def load(self, spark: SparkSession, path: str) -> FittedFeatures:
        """Read features written by :meth:`save` of the same pipeline."""
        state = json.loads(spark.read.text(path).first().value)
        comps = state["components"]
        return self._fitted(
            OneHotEncoding(state["vocab"]), Standardizer(**state["scaler"]),
            comps and Components(comps["names"], np.array(comps["loadings"]), comps["explained"]))


@dataclass
class HashedFeatures:
    """Features of columns with too many values to keep a name and a place for each.

    Nothing is fitted.  A hash places every value of the ``categorical`` columns in one
    of ``slots`` slots, and every ``numeric`` column in one of its own; a value that is
    ``NULL`` has none.  With ``n`` values in all, one shares its slot with another at a
    chance of about ``n / slots``, as long as that is small.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    slots: int = 1 << 18

    def transform(self, df: DataFrame, label: Column | None = None,
                  keep: Sequence[str | Column] = ()) -> DataFrame:
        """Model input for ``df``: ``keep`` columns, ``label`` and sparse ``features``."""
        from pyspark.ml.feature import FeatureHasher

        require_numeric(df, self.numeric)
        out = [col(k) if isinstance(k, str) else k for k in keep]
        if label is not None:
            out.append(label.cast("double").alias("label"))
        used = {f"__{c}": col(c).cast("double") for c in self.numeric}
        used |= {f"__{c}": col(c).cast("string") for c in self.categorical}
        wide = df.select(*out, *[x.alias(name) for name, x in used.items()])
        return FeatureHasher(inputCols=list(used), outputCol="features", numFeatures=self.slots).transform(wide).drop(*used)


# --------------------------------------------------------------------------
# Splits
# --------------------------------------------------------------------------

def assign_split(
    df: DataFrame,
    key: Sequence[str],
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 42,
    names: Sequence[str] = ("train", "test"),
    output: str = "split",
) -> DataFrame:
    """Add a column naming the part each row belongs to.

    The part depends only on a hash of the key columns and the seed, so the
    split is the same under any partitioning, row order or rerun, needs no
    shuffle and no sort, and rows sharing a key share a part.  Without a
    natural key, pass all columns: exact copies then stay together, which
    also keeps a copy of a test row out of training.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    hashed = key_hash(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(min(int(acc * 2**64) - 2**63, 2**63 - 1))
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(hashed < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(output, expr)


def split(df: DataFrame, key: Sequence[str], weights: Sequence[float] = (0.7, 0.3),
          seed: int = 42) -> list[DataFrame]:
    """Disjoint parts of ``df`` in the given proportions (see :func:`assign_split`)."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = assign_split(df, key, weights, seed, names, "_part")
    return [tagged.filter(F.col("_part") == n).drop("_part") for n in names]

