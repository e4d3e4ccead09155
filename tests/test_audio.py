import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import classification as cls
from cadenza.operators import clustering
from cadenza.plans import audio
from tests.oracle import assert_same_rows

CASES = [
    (audio.assemble_scaled_features, audio.ASSEMBLE_SCALED_FEATURES_SQL),
    (audio.index_genre_labels, audio.INDEX_GENRE_LABELS_SQL),
    (audio.genre_silhouette, audio.GENRE_SILHOUETTE_SQL),
    (audio.classification_overall_metrics, audio.CLASSIFICATION_OVERALL_METRICS_SQL),
    (audio.classification_per_class_metrics, audio.CLASSIFICATION_PER_CLASS_METRICS_SQL),
    (audio.classification_weighted_metrics, audio.CLASSIFICATION_WEIGHTED_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, digits=6)


def test_metrics_example(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "label STRING, prediction STRING")
    per = {r.label: r.f1 for r in cls.per_class_metrics(pred).collect()}
    assert per == pytest.approx({"a": 2 / 3, "b": 0.5, "c": 0.0})
    w = cls.weighted_metrics(cls.per_class_metrics(pred)).first()
    assert w.weighted_precision == pytest.approx(7 / 12) and w.weighted_f1 == pytest.approx(11 / 24)
    assert w.weighted_recall == pytest.approx(0.5)
    assert cls.overall_accuracy(pred).first().accuracy == pytest.approx(0.5)


def brute_silhouette(x, g):
    n = len(x)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    out = []
    for i in range(n):
        same = (g == g[i])
        if same.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, g == h].mean() for h in set(g) if h != g[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    g = np.array([0] * 25 + [1] * 20 + [2] * 14 + [3])
    x[g == 1] += 2.0
    df = spark.createDataFrame([(int(k), [float(v) for v in row]) for k, row in zip(g, x)], "g INT, f ARRAY<DOUBLE>")
    got = clustering.silhouette(df, "f", "g").first()
    assert got.silhouette == pytest.approx(brute_silhouette(x, g), rel=1e-9)
    assert got.n_rows == 60 and got.n_groups == 4
    blocks = clustering.silhouette(df, "f", "g", group_block=2).first()
    assert blocks.silhouette == pytest.approx(got.silhouette, rel=1e-9) and blocks.n_rows == 60
    single = clustering.silhouette(df.where(F.col("g") == 0), "f", "g").first()
    assert single.silhouette is None and single.n_groups == 1


def test_kmeans_laws(spark, sf001):
    table = audio.train_kmeans_model(spark, sf001, k=100, seed=1)
    rows = table.collect()
    features = spark.read.parquet(f"{sf001}/fma_features.parquet").where("split = 'training'")
    complete = features.dropna(subset=audio.COEFFICIENTS).count()
    assert len(rows) <= 100 and sum(r["size"] for r in rows) == complete
    again = {r.cluster: r.centre for r in audio.train_kmeans_model(spark, sf001, k=100, seed=1).collect()}
    assert all(np.allclose(r.centre, again[r.cluster]) for r in rows)
    sil = audio.evaluate_kmeans_silhouette(spark, sf001).first()
    assert -1 <= sil.silhouette <= 1 and sil.n_rows > 0


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(scale=20, size=(3, 20))
    data = [(i, *[float(v) for v in centres[i % 3] + rng.normal(size=20)]) for i in range(300)]
    cols = [f"mfcc_{j:02d}" for j in range(20)]
    df = spark.createDataFrame(data, ["track_id"] + cols)
    model = clustering.train_kmeans(df, cols, k=3, seed=1)
    assigned = clustering.assign_clusters(model, df).select("track_id", "cluster").collect()
    groups = {}
    for r in assigned:
        groups.setdefault(r.track_id % 3, set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values()) and len(set().union(*groups.values())) == 3


def test_classifier_learns_separable_genres(spark, tmp_path):
    rng = np.random.default_rng(1)
    cols = [f"mfcc_{j:02d}" for j in range(20)]
    rows = []
    for i in range(240):
        genre = ["Rock", "Jazz", "Folk", None][i % 4]
        shift = {"Rock": 0, "Jazz": 6, "Folk": -6, None: 0}[genre]
        split = "training" if i < 180 else "validation"
        rows.append((i, f"artist{i % 7}", "t", split, genre, *[float(v) for v in rng.normal(size=20) + shift]))
    df = spark.createDataFrame(rows, ["track_id", "artist_name", "title", "split", "genre"] + cols)
    train = df.where("split = 'training'")
    model, table = cls.tune_classifier(train, cols, reg_params=[0.001, 0.01], elastic_nets=[0.1], parallelism=2)
    grid = table.collect()
    assert len(grid) == 2 and sum(r.is_best for r in grid) == 1
    pred = cls.predict_all(model, df.where("split = 'validation'"))
    assert pred.count() == 60
    report = {(r.scope, r.genre): r for r in cls.metrics_report(pred.where("known_label"), "genre", "predicted").collect()}
    assert report[("overall", None)].f1 > 0.9


def test_missing_genres_are_filled_in(spark, tmp_path):
    # made-up recordings whose genres lie far apart; some lack the genre, some a coefficient too
    rng = np.random.default_rng(5)
    shift = {"Rock": 0, "Jazz": 8, "Folk": -8}
    rows = []
    for i in range(200):
        true = list(shift)[i % 3]
        values = [float(v) for v in rng.normal(size=20) + shift[true]]
        if i % 25 == 0:
            values[3] = None
        split = "training" if i < 150 else "test"
        rows.append((i, "a", "t", split, "Polka" if i == 199 else None if i % 5 == 0 else true, *values))
    schema = "track_id BIGINT, artist_name STRING, title STRING, split STRING, genre STRING, " + ", ".join(f"{c} DOUBLE" for c in audio.COEFFICIENTS)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fma_features.parquet")
    found = audio.complete_genre_labels(spark, str(tmp_path), reg_params=[0.01], elastic_nets=[0.1])
    assert found.columns == ["track_id", "genre", "source", "probability"]
    got = {r.track_id: r for r in found.collect()}
    assert len(got) == 200 and got[199].genre == "Polka"
    for i, r in got.items():
        if i % 5:
            assert (r.genre, r.source, r.probability) == (rows[i][4], "given", None)
        elif i % 25 == 0:
            assert (r.genre, r.source, r.probability) == (None, "unknown", None)
        else:
            assert (r.genre, r.source) == (list(shift)[i % 3], "predicted") and 1 / 3 <= r.probability <= 1
