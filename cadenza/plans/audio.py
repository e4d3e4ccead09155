"""Audio-feature jobs: scaled features, label numbering, k-means, silhouettes and genre classification."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import classification as cls
from cadenza.operators import clustering
from cadenza.operators import features as feat
from cadenza.session import new_run_dir
from cadenza.sources import read_table, write_parquet

COEFFICIENTS = [f"mfcc_{i:02d}" for i in range(20)]


def _recordings(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return read_table(spark, data_dir, "fma_features").where(F.col("split") == split)


def _complete(df: DataFrame) -> tuple[DataFrame, list[str]]:
    columns = feat.feature_columns(df)
    return feat.complete_rows(df, columns), columns


def assemble_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.assemble_scaled_features(_recordings(spark, data_dir, "training"))


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in COEFFICIENTS)
_SCALED = ", ".join(f"CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 "
                    f"ELSE {c} / stddev_samp({c}) OVER () END" for c in COEFFICIENTS)

ASSEMBLE_SCALED_FEATURES_SQL = f"""
SELECT track_id, [{_SCALED}] AS features FROM fma_features WHERE split = 'training' AND {_COMPLETE}
"""


def index_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.index_labels(_recordings(spark, data_dir, "training"), "genre")


INDEX_GENRE_LABELS_SQL = """
SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS INTEGER) AS label_index,
       count(*) AS n_rows
FROM fma_features WHERE split = 'training' AND genre IS NOT NULL GROUP BY genre
"""


def train_kmeans_model(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 1, max_iter: int = 20,
                       model_dir: str | None = None) -> DataFrame:
    """Fits scaler + k-means on complete training rows, saves the fitted pipeline (replacing
    ``model_dir``), and returns (cluster, centre, size) for the non-empty clusters."""
    rows, columns = _complete(_recordings(spark, data_dir, "training"))
    model = clustering.train_kmeans(rows, columns, k, seed, max_iter)
    target = model_dir or new_run_dir(spark, "kmeans_model")
    model.write().overwrite().save(target)
    return clustering.cluster_table(model, rows)


def evaluate_kmeans_silhouette(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Assigns complete validation rows to the saved clusters and returns their mean silhouette. Without
    ``model_dir`` the model is first trained and saved by :func:`train_kmeans_model`."""
    if model_dir is None:
        model_dir = new_run_dir(spark, "kmeans_model")
        train_kmeans_model(spark, data_dir, model_dir=model_dir)
    model = PipelineModel.load(model_dir)
    rows, _ = _complete(_recordings(spark, data_dir, "validation"))
    assigned = clustering.assign_clusters(model, rows)
    return clustering.silhouette(assigned, "features", "cluster").select("silhouette", "n_rows")


def genre_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the given genres over complete, labelled training rows in scaled feature space."""
    rows, columns = _complete(_recordings(spark, data_dir, "training").where(F.col("genre").isNotNull()))
    stds = feat.sample_std(rows, columns)
    scaled = rows.select("genre", feat.scaled_array(columns, stds).alias("features"))
    return clustering.silhouette(scaled, "features", "genre")


_PLAIN = ", ".join(f"{c} / stddev_samp({c}) OVER ()" for c in COEFFICIENTS)

GENRE_SILHOUETTE_SQL = f"""
WITH r AS (SELECT track_id, genre, [{_PLAIN}] AS v FROM fma_features
           WHERE split = 'training' AND genre IS NOT NULL AND {_COMPLETE}),
m AS (SELECT a.track_id AS id, a.genre AS ga, b.genre AS gb, avg(list_distance(a.v, b.v) ^ 2) AS md
      FROM r a JOIN r b ON a.track_id <> b.track_id GROUP BY a.track_id, a.genre, b.genre),
n AS (SELECT genre, count(*) AS cnt FROM r GROUP BY genre),
s AS (SELECT r.track_id, r.genre,
             (SELECT md FROM m WHERE m.id = r.track_id AND m.gb = r.genre) AS a,
             (SELECT min(md) FROM m WHERE m.id = r.track_id AND m.gb <> r.genre) AS b
      FROM r)
SELECT avg(CASE WHEN n.cnt = 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette, count(*) AS n_rows,
       CAST((SELECT count(*) FROM n) AS INTEGER) AS n_groups
FROM s JOIN n ON s.genre = n.genre
"""


def train_genre_classifier(spark: SparkSession, data_dir: str, reg_params=None, elastic_nets=None,
                           model_dir: str | None = None) -> DataFrame:
    """Cross-validates the logistic-regression grid on complete training rows, refits and saves the best
    pipeline (replacing ``model_dir``), and returns the grid with its mean F1 and the chosen point."""
    rows, columns = _complete(_recordings(spark, data_dir, "training"))
    model, table = cls.tune_classifier(rows, columns, reg_params, elastic_nets)
    model.write().overwrite().save(model_dir or new_run_dir(spark, "genre_model"))
    return table


def evaluate_genre_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                              out_dir: str | None = None, reg_params=None, elastic_nets=None) -> DataFrame:
    """Scores every complete validation row with the saved model, writes the predictions, and reports
    per-genre, weighted and overall precision, recall and F1 over rows whose genre the model knows."""
    if model_dir is None:
        model_dir = new_run_dir(spark, "genre_model")
        train_genre_classifier(spark, data_dir, reg_params, elastic_nets, model_dir=model_dir)
    model = PipelineModel.load(model_dir)
    rows, _ = _complete(_recordings(spark, data_dir, "validation"))
    target = out_dir or new_run_dir(spark, "genre_predictions")
    write_parquet(cls.predict_all(model, rows).select("track_id", "genre", "predicted", "known_label"), target)
    scored = spark.read.parquet(target).where(F.col("known_label"))
    return cls.metrics_report(scored, "genre", "predicted")


def complete_genre_labels(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None,
                          reg_params=None, elastic_nets=None) -> DataFrame:
    """Writes and returns a genre for every recording: its own where it has one, else the saved model's best guess
    with its probability. Without ``model_dir`` the model is first trained and saved by :func:`train_genre_classifier`."""
    if model_dir is None:
        model_dir = new_run_dir(spark, "genre_model")
        train_genre_classifier(spark, data_dir, reg_params, elastic_nets, model_dir=model_dir)
    recordings = read_table(spark, data_dir, "fma_features")
    target = out_dir or new_run_dir(spark, "genre_labels")
    write_parquet(cls.complete_labels(PipelineModel.load(model_dir), recordings, feat.feature_columns(recordings)), target)
    return spark.read.parquet(target)


def _majority_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _recordings(spark, data_dir, "training")
    test = _recordings(spark, data_dir, "validation").where(F.col("genre").isNotNull())
    return cls.artist_majority_predictions(train, test)


def classification_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.overall_accuracy(_majority_predictions(spark, data_dir), "genre", "prediction")


def classification_per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.per_class_metrics(_majority_predictions(spark, data_dir), "genre", "prediction")


def classification_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.weighted_metrics(cls.per_class_metrics(_majority_predictions(spark, data_dir), "genre", "prediction"))


_MAJORITY = """
WITH tr AS (SELECT artist_name, genre FROM fma_features WHERE split = 'training' AND genre IS NOT NULL),
kc AS (SELECT artist_name, genre, row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, genre) AS r
       FROM tr WHERE artist_name IS NOT NULL GROUP BY artist_name, genre),
top AS (SELECT genre FROM tr GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1),
p AS (SELECT v.genre, coalesce(kc.genre, (SELECT genre FROM top)) AS prediction
      FROM fma_features v LEFT JOIN kc ON kc.artist_name = v.artist_name AND kc.r = 1
      WHERE v.split = 'validation' AND v.genre IS NOT NULL),
"""

CLASSIFICATION_OVERALL_METRICS_SQL = _MAJORITY.rstrip().rstrip(",") + """
SELECT avg(CASE WHEN genre = prediction THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n_rows FROM p
"""

CLASSIFICATION_PER_CLASS_METRICS_SQL = _MAJORITY + """
c AS (SELECT g.genre,
             (SELECT count(*) FROM p WHERE p.genre = g.genre AND p.prediction = g.genre) AS tp,
             (SELECT count(*) FROM p WHERE p.prediction = g.genre) AS np,
             (SELECT count(*) FROM p WHERE p.genre = g.genre) AS nl
      FROM (SELECT DISTINCT genre FROM p) g),
pr AS (SELECT genre, CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS precision,
              CASE WHEN nl > 0 THEN tp / nl ELSE 0.0 END AS recall, nl FROM c)
SELECT genre, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       nl AS n_labelled
FROM pr
"""

CLASSIFICATION_WEIGHTED_METRICS_SQL = f"""
WITH per AS ({CLASSIFICATION_PER_CLASS_METRICS_SQL})
SELECT sum(precision * n_labelled) / sum(n_labelled) AS weighted_precision,
       sum(recall * n_labelled) / sum(n_labelled) AS weighted_recall,
       sum(f1 * n_labelled) / sum(n_labelled) AS weighted_f1
FROM per
"""
