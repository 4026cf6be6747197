"""The class-balanced default model, as one MLlib ``PipelineModel``.

Stages: centring and scaling by the training mean and population standard
deviation (a ``SQLTransformer`` whose constants are fitted here), one-hot
encoding with one slot per training category and all zeros for an unseen one,
vector assembly, and a weighted L2 logistic regression. The whole pipeline is
saved and reloaded as one object.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lendscope.columns import (
    CATEGORICAL_FEATURES,
    ENHANCED_MONITORING_FROM,
    LOAN_ID,
    NUMERIC_FEATURES,
    PREDICTED_DEFAULT_ABOVE,
    PRIORITY_REVIEW_FROM,
    PROBABILITY_BANDS,
    TARGET,
)
from lendscope.functions import band

FEATURES = "features"
LABEL = "_label"
WEIGHT = "_weight"
LONGEST_PLAIN_CATEGORY = 63  # characters; a digest has 64, so it never equals a category that stands for itself


def model_frame(
    segmented: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, target=TARGET, carried: tuple = ()
) -> DataFrame:
    """Model features and target; numerics as double; loans missing any of them dropped. ``carried`` columns come along.

    Each column has a null test of its own: Spark then leaves out those of columns that always have a value, such as the
    scorecard's. One test of all columns, like ``dropna``'s, would work out the whole scorecard again for every loan.
    """
    numeric = [c for c in numeric if c in segmented.columns]
    categorical = [c for c in categorical if c in segmented.columns]
    frame = segmented.select(
        LOAN_ID,
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *categorical,
        F.col(target).cast("bigint").alias(target),
        *carried,
    )
    for c in [*numeric, *categorical, target]:
        frame = frame.where(F.col(c).isNotNull())
    for c in numeric:
        if not isinstance(segmented.schema[c].dataType, IntegralType):
            frame = frame.where(~F.isnan(c))
    return frame


@dataclass(frozen=True)
class ScalingFit:
    """Per numeric feature: (name, mean, scale) in feature order."""

    stats: tuple

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(name, i, mean, scale) for i, (name, mean, scale) in enumerate(self.stats, 1)],
            "feature string, position bigint, mean double, scale double",
        )

    def transformer(self) -> SQLTransformer:
        def lit(x: float) -> str:
            return f"CAST('{float(x)!r}' AS DOUBLE)"

        exprs = ", ".join(f"({n} - {lit(m)}) / {lit(s)} AS {n}__scaled" for n, m, s in self.stats)
        return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def fit_scaling(train: DataFrame, numeric=NUMERIC_FEATURES) -> ScalingFit:
    """Training mean and population standard deviation (1 where it is 0)."""
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first().asDict()
    stats = []
    for c in numeric:
        m = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        s = row[f"s_{c}"]
        stats.append((c, float(m), 1.0 if not s else float(s)))
    return ScalingFit(tuple(stats))


def class_weights(train: DataFrame, target: str = TARGET) -> tuple:
    """Balanced weights n / (2 * n_class), also when one class is absent, and the per-class counts they come from."""
    counts = {r[0]: r[1] for r in train.groupBy(target).count().collect()}
    n = sum(counts.values())
    return {c: n / (2 * k) for c, k in counts.items()}, counts


def weight_column(weights: dict, target: str = TARGET):
    expr = None
    for c, w in weights.items():
        cond = F.col(target) == F.lit(c)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr


def feature_stages(scaling: ScalingFit, categorical=CATEGORICAL_FEATURES) -> list:
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    return [
        scaling.transformer(),
        StringIndexer(inputCols=list(categorical), outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        VectorAssembler(
            inputCols=[f"{n}__scaled" for n, _, _ in scaling.stats] + ohe, outputCol=FEATURES, handleInvalid="keep"
        ),
    ]


def category_key(column: str) -> Column:
    """The category itself, or the SHA-256 digest of a long one."""
    c = F.col(column)
    return F.when(F.length(c) > LONGEST_PLAIN_CATEGORY, F.sha2(c, 256)).otherwise(c)


@lru_cache(maxsize=4)
def indexer_by_key(indexer: StringIndexerModel) -> PipelineModel:
    """``indexer`` with the same numbers, for the keys of the categories."""
    stages = []
    for column, number, values in zip(indexer.getInputCols(), indexer.getOutputCols(), indexer.labelsArray):
        keys = [sha256(v.encode()).hexdigest() if len(v) > LONGEST_PLAIN_CATEGORY else v for v in values]
        stages.append(StringIndexerModel.from_labels(keys, f"{column}__key", number, indexer.getHandleInvalid()))
    return PipelineModel(stages)


def index_categories(indexer: StringIndexerModel, df: DataFrame) -> DataFrame:
    """As ``indexer.transform``, but looking up short keys.

    Spark sends all categories with every task. Purposes in free text are long, and larger books have more of them and
    more tasks, so sending the texts would take time with the square of the book.
    """
    return indexer_by_key(indexer).transform(df.withColumns({f"{c}__key": category_key(c) for c in indexer.getInputCols()}))


def without_metadata(df: DataFrame) -> DataFrame:
    """``df`` without what MLlib notes in its schema: the text of every category, which each job would carry along."""
    return df.select(*[F.col(c).alias(c, metadata={}) for c in df.columns])


def training_vectors(features: PipelineModel, prepared: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Feature vector, label and weight of each training loan.

    The fit runs one job per step, and Spark sends the whole plan of the vectors with each. ``keep`` writes the
    loans once their categories are numbers, so that this plan no longer holds the categories' texts.
    """
    scaling, indexer, encoder, assembler = features.stages
    indexed = index_categories(indexer, prepared).select(*NUMERIC_FEATURES, *indexer.getOutputCols(), LABEL, WEIGHT)
    encoded = encoder.transform(scaling.transform(keep(without_metadata(indexed))))
    return without_metadata(assembler.transform(encoded).select(FEATURES, LABEL, WEIGHT))


def fit_features(train: DataFrame) -> PipelineModel:
    """The scaling and one-hot stages, fitted on the training loans; they need no classifier."""
    return Pipeline(stages=feature_stages(fit_scaling(train))).fit(train)


def fit_default_model(
    train: DataFrame,
    target: str = TARGET,
    max_iter: int = 1000,
    tol: float = 1e-7,
    keep: Callable[[DataFrame], DataFrame] = lambda indexed: indexed,
    features: PipelineModel | None = None,
) -> PipelineModel:
    """Weighted logistic regression minimising sum(w * logloss) + |beta|^2 / 2, intercept unpenalised.

    The scaling and one-hot stages are fitted first, unless given as ``features``, then MLlib's
    ``LogisticRegression`` (L-BFGS with distributed gradients). ``keep`` writes an intermediate table and reads it back.
    """
    features = features or fit_features(train)
    weights, counts = class_weights(train, target)
    prepared = train.withColumn(LABEL, F.col(target).cast("double")).withColumn(WEIGHT, weight_column(weights, target))
    classifier = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=1.0 / sum(counts.values()),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    ).fit(training_vectors(features, prepared, keep))
    return PipelineModel(stages=[*features.stages, classifier])


def scaling_of(model: PipelineModel) -> ScalingFit:
    """Recover the fitted scaling constants from a pipeline's SQL stage."""
    import re

    statement = model.stages[0].getStatement()
    found = re.findall(r"\((\w+) - CAST\('([^']+)' AS DOUBLE\)\) / CAST\('([^']+)' AS DOUBLE\)", statement)
    return ScalingFit(tuple((n, float(m), float(s)) for n, m, s in found))


def feature_names(model: PipelineModel, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> list:
    """Slot names: numeric names, then column_value for each training category in slot order."""
    labels = model.stages[1].labelsArray
    names = list(numeric)
    for col, values in zip(categorical, labels):
        names += [f"{col}_{v}" for v in values]
    return names


def one_hot_table(model: PipelineModel, categorical=CATEGORICAL_FEATURES, first_slot: int | None = None) -> list:
    labels = model.stages[1].labelsArray
    slot = first_slot if first_slot is not None else len(scaling_of(model).stats) + 1
    rows = []
    for col, values in zip(categorical, labels):
        for v in values:
            rows.append((col, v, f"{col}_{v}", slot))
            slot += 1
    return rows


def coefficient_rows(model: PipelineModel) -> list:
    lr = model.stages[-1]
    names = feature_names(model)
    return [(n, float(v)) for n, v in zip(names, lr.coefficients.toArray())]


def intercept(model: PipelineModel) -> float:
    return float(model.stages[-1].intercept)


def probability_of_default(model: PipelineModel, df: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """``df`` with ``predicted_default_probability``; null when a numeric feature is missing.

    The features are tested as one array. Spark doesn't compile such a test into the steps around it, which together
    would make a method too long for the JVM to compile, and several times slower.
    """
    complete = F.forall(F.array(*[F.col(c).cast("double") for c in numeric]), lambda x: x.isNotNull() & ~F.isnan(x))
    scaling, indexer, *others = model.stages
    scored = PipelineModel(others).transform(index_categories(indexer, scaling.transform(df)))
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("predicted_default_probability", F.when(complete, p)).select(
        *df.columns, "predicted_default_probability"
    )


def model_risk_band():
    return band(PROBABILITY_BANDS)


def model_priority():
    p = F.col("predicted_default_probability")
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= F.lit(PRIORITY_REVIEW_FROM), F.lit("Priority Review"))
        .when(p >= F.lit(ENHANCED_MONITORING_FROM), F.lit("Enhanced Monitoring"))
        .otherwise(F.lit("Routine Monitoring"))
    )


def predicted_flag():
    p = F.col("predicted_default_probability")
    return F.when(p.isNotNull(), F.when(p > F.lit(PREDICTED_DEFAULT_ABOVE), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def score_loans(model: PipelineModel, segmented: DataFrame) -> DataFrame:
    """All segmented columns plus probability, flag and band; ``model_priority`` replaced."""
    with_p = probability_of_default(model, segmented)
    out = with_p.withColumns(
        {
            "predicted_default_flag": predicted_flag(),
            "model_risk_band": model_risk_band(),
            "model_priority": model_priority(),
        }
    )
    cols = [c for c in segmented.columns] + ["predicted_default_probability", "predicted_default_flag", "model_risk_band"]
    return out.select(*cols)
