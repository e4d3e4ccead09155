"""Genre classification: a tuned multinomial logistic regression, a simple artist-majority baseline, and
their precision / recall / F1 metrics."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.features import complete_rows

# Hyper-parameter grid searched by default.
ELASTIC_NET_GRID = [0.01, 0.1, 0.2, 0.5, 0.8]
REG_PARAM_GRID = [0.001, 0.01, 0.05, 0.1, 0.5]


def classifier_pipeline(columns: list[str], label: str = "genre", max_iter: int = 100, tol: float = 1e-6) -> Pipeline:
    """Assemble, scale by deviation (fitted on every row, unlabelled ones included), number labels by
    frequency (rows with a null or unseen label drop here), multinomial elastic-net logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw_features", handleInvalid="error"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        StringIndexer(inputCol=label, outputCol="label", handleInvalid="skip", stringOrderType="frequencyDesc"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, tol=tol),
    ])


def tune_classifier(rows: DataFrame, columns: list[str], reg_params=None, elastic_nets=None, folds: int = 3,
                    seed: int = 7, parallelism: int = 8) -> tuple[PipelineModel, DataFrame]:
    """Cross-validates the grid by weighted F1 and refits the best setting on all rows.

    Returns (best fitted pipeline, one row per grid point: reg_param, elastic_net, mean_f1, is_best). The
    best point is the highest mean F1, ties to the smaller reg_param, then the smaller elastic_net. Grid
    points are fitted ``parallelism`` at a time. Scaling and label numbers do not depend on the grid: they are
    fitted once on all rows, and only the regression is cross-validated, on their cached result.
    """
    reg_params = sorted(set(reg_params or REG_PARAM_GRID))
    elastic_nets = sorted(set(elastic_nets or ELASTIC_NET_GRID))
    *preparation, lr = classifier_pipeline(columns).getStages()
    prepared = Pipeline(stages=preparation).fit(rows)
    grid = ParamGridBuilder().addGrid(lr.regParam, reg_params).addGrid(lr.elasticNetParam, elastic_nets).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    labelled = prepared.transform(rows).select("features", "label").cache()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        seed=seed, parallelism=parallelism)
    cv_model = cv.fit(labelled)
    results = [(pm[lr.regParam], pm[lr.elasticNetParam], float(m)) for pm, m in zip(grid, cv_model.avgMetrics)]
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    table = rows.sparkSession.createDataFrame(
        [(r, e, m, (r, e) == best[:2]) for r, e, m in results],
        "reg_param DOUBLE, elastic_net DOUBLE, mean_f1 DOUBLE, is_best BOOLEAN")
    fitted = lr.fit(labelled, {lr.regParam: best[0], lr.elasticNetParam: best[1]})
    labelled.unpersist()
    return PipelineModel([*prepared.stages, fitted]), table


def predict_all(model: PipelineModel, rows: DataFrame, label: str = "genre") -> DataFrame:
    """Scores every row, unlabelled ones too: the label-numbering stage is bypassed when predicting, and the
    predicted index is mapped back to its label name in ``predicted``."""
    assembler, scaler, indexer, classifier = model.stages
    scored = classifier.transform(scaler.transform(assembler.transform(rows)))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    known = F.col(label).isin(list(indexer.labels))
    return (names.transform(scored).drop("raw_features", "features", "rawPrediction", "probability")
            .withColumn("known_label", F.coalesce(known, F.lit(False))))


def complete_labels(model: PipelineModel, rows: DataFrame, columns: list[str], label: str = "genre",
                    key: str = "track_id") -> DataFrame:
    """(key, label, source, probability): labels that rows have stay ('given'), missing ones are the model's most
    probable label ('predicted'), or null where one of ``columns`` is missing too ('unknown')."""
    assembler, scaler, indexer, classifier = model.stages
    nothing = F.lit(None).cast("double")
    missing = rows.where(F.col(label).isNull())
    ready = complete_rows(missing, columns)
    scored = classifier.transform(scaler.transform(assembler.transform(ready.select(key, *columns))))
    names = IndexToString(inputCol="prediction", outputCol=label, labels=indexer.labels)
    predicted = names.transform(scored).select(key, label, F.lit("predicted").alias("source"),
                                               F.array_max(vector_to_array("probability")).alias("probability"))
    given = rows.where(F.col(label).isNotNull()).select(key, label, F.lit("given").alias("source"), nothing.alias("probability"))
    unknown = missing.where(reduce(or_, [F.col(c).isNull() for c in columns])).select(
        key, label, F.lit("unknown").alias("source"), nothing.alias("probability"))
    return given.unionByName(predicted).unionByName(unknown)


def artist_majority_predictions(train: DataFrame, test: DataFrame, label: str = "genre",
                                key: str = "artist_name") -> DataFrame:
    """Predicts each test row's label as the most frequent training label of the same ``key`` (ties by label);
    rows whose key has no labelled training row (or is null) get the most frequent label overall.

    Training rows are first counted per (key, label), so the per-key choice works on one small row per
    label, never on a key's raw rows.
    """
    labelled = train.where(F.col(label).isNotNull())
    per_key = labelled.where(F.col(key).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(label).asc())
    choice = (per_key.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
              .select(key, F.col(label).alias("_key_choice")))
    top = (labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col(label).asc()).select(label).first())
    fallback = F.lit(top[0] if top else None).cast("string")
    return (test.join(choice, key, "left")
            .withColumn("prediction", F.coalesce(F.col("_key_choice"), fallback)).drop("_key_choice"))


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def per_class_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, precision, recall, f1, n_labelled) per label occurring in ``label``; undefined ratios are 0.

    Everything comes from the confusion counts (one row per (label, prediction) pair), so the rows are
    counted once and the rest works on a table the size of the label set squared.
    """
    rows = pred.where(F.col(label).isNotNull())
    conf = rows.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    labelled = conf.groupBy("t").agg(F.sum("c").alias("n_labelled"))
    hits = conf.where(F.col("t") == F.col("p")).groupBy("t").agg(F.sum("c").alias("tp"))
    predicted = conf.groupBy(F.col("p").alias("t")).agg(F.sum("c").alias("n_predicted"))
    per = (labelled.join(hits, "t", "left").join(predicted, "t", "left")
           .fillna(0, ["tp", "n_predicted"])
           .withColumn("precision", _ratio("tp", "n_predicted"))
           .withColumn("recall", _ratio("tp", "n_labelled")))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return per.select(F.col("t").alias(label), "precision", "recall", f1.alias("f1"),
                      F.col("n_labelled").cast("bigint").alias("n_labelled"))


def weighted_metrics(per_class: DataFrame) -> DataFrame:
    """Per-class values averaged with weights equal to each class's share of labelled rows."""
    total = F.sum("n_labelled")
    return per_class.agg(*[(F.sum(F.col(m) * F.col("n_labelled")) / total).alias(f"weighted_{m}")
                           for m in ("precision", "recall", "f1")])


def overall_accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of labelled rows predicted correctly (micro precision = recall = F1), and the row count."""
    rows = pred.where(F.col(label).isNotNull())
    return rows.agg((F.sum(F.when(F.col(label) == F.col(prediction), 1).otherwise(0)) / F.count(F.lit(1)))
                    .alias("accuracy"), F.count(F.lit(1)).alias("n_rows"))


def metrics_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(scope, genre, precision, recall, f1): one 'class' row per label, one 'weighted', one 'overall'."""
    per = per_class_metrics(pred, label, prediction).cache()
    weighted = weighted_metrics(per)
    overall = overall_accuracy(pred, label, prediction)
    classes = per.select(F.lit("class").alias("scope"), F.col(label).alias("genre"), "precision", "recall", "f1")
    w = weighted.select(F.lit("weighted").alias("scope"), F.lit(None).cast("string").alias("genre"),
                        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
                        F.col("weighted_f1").alias("f1"))
    o = overall.select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("genre"),
                       F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                       F.col("accuracy").alias("f1"))
    return classes.unionByName(w).unionByName(o)
