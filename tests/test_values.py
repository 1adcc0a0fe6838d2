"""Results of county, scan and model jobs against plain NumPy on the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators.prepare import one_hot
from kiln.plans import county, models
from kiln.session import read_table
from kiln.sources import model_store


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def network(model, z):
    h = z @ model["fc1.weight"].array().T + model["fc1.bias"].vals
    h = (h - model["bn1.running_mean"].vals) / np.sqrt(model["bn1.running_var"].vals + 1e-5) * model["bn1.weight"].vals + model["bn1.bias"].vals
    return np.maximum(h, 0) @ model["fc2.weight"].array()[0] + model["fc2.bias"].vals[0]


def test_one_hot_has_width_and_base(spark):
    df = spark.createDataFrame([(0,), (2,), (4,), (None,)], "v int")
    assert [r[0] for r in df.select(one_hot(F.col("v"), 3, first=2)).collect()] == [[0, 0, 0], [1, 0, 0], [0, 0, 1], [0, 0, 0]]
    assert df.select(one_hot(F.col("v"), 2)).first()[0] == [1, 0]


def test_components_are_those_of_the_covariance(spark, root):
    rows = county.labelled(county.current_rows(spark, root)).select("record_id", *county.MODEL_FEATURES).toPandas().set_index("record_id")
    x = rows.astype(float).fillna(rows.astype(float).mean()).to_numpy()
    axes = np.linalg.eigh(np.cov(x.T, bias=True))[1][:, :-3:-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    found = county.county_pca(spark, root).toPandas().set_index("record_id").loc[rows.index]
    assert np.allclose(found[["pca_0", "pca_1"]].to_numpy(), (x - x.mean(axis=0)) @ axes, atol=1e-6)


def test_scores_by_saved_and_by_own_statistics(spark, root, out_dir):
    model = model_store.load_latest(read_table(spark, root, "model_tensors"), "mlp_16_county")
    new = county.unlabelled(county.current_rows(spark, root)).toPandas().set_index("record_id")
    x = new[model["features"].names].astype(float)
    saved = county.county_mlp_score(spark, root, out=out_dir).toPandas().set_index("record_id").loc[x.index]
    assert np.allclose(saved.iloc[:, 0], network(model, np.nan_to_num((x.to_numpy() - model["scaler_mean"].vals) / model["scaler_scale"].vals)))
    filled = x.fillna(x.mean()).to_numpy()
    own = county.county_mlp_score_batch_stats(spark, root).toPandas().set_index("record_id").loc[x.index]
    assert np.allclose(own.iloc[:, 0], network(model, (filled - filled.mean(axis=0)) / (filled.std(axis=0) + 1e-8)))
    written = spark.read.parquet(out_dir)
    assert written.columns == ["predicted_target_death_rate", *read_table(spark, root, "county_records").columns]
    assert written.count() == len(x) and written.where("target_death_rate is not null").count() == 0
    evaluated = county.county_mlp_evaluate(spark, root).first()
    old = county.labelled(county.current_rows(spark, root)).toPandas()
    z = np.nan_to_num((old[model["features"].names].astype(float).to_numpy() - model["scaler_mean"].vals) / model["scaler_scale"].vals)
    assert evaluated.mse == pytest.approx(np.mean((old.target_death_rate - network(model, z)) ** 2))


def test_absent_and_empty_features_are_named(spark, root, out_dir):
    records = read_table(spark, root, "county_records")
    read_table(spark, root, "model_tensors").write.parquet(f"{out_dir}/model_tensors.parquet")
    gone = ["incidence_rate", "poverty_percent"]
    with pytest.raises(ValueError, match="incidence_rate, poverty_percent"):
        county.model_inputs(records.drop(*gone), ["Incidence_Rate".lower(), "poverty_percent", "median_age"])
    records.withColumn("poverty_percent", F.lit(None).cast("double")).write.parquet(f"{out_dir}/county_records.parquet")
    with pytest.raises(ValueError, match="poverty_percent"):
        county.county_mlp_score_batch_stats(spark, out_dir)


def test_run_log_keeps_settings_of_all_runs(spark, root, out_dir):
    for _ in range(2):
        county.county_linear_train(spark, root, out=out_dir)
    log = spark.read.parquet(f"{out_dir}/run_log").toPandas()
    assert len(log) == 2 and log.version.nunique() == 2 and set(log.split_seed) == {100}
    assert set(zip(log.missing_max, log.corr_min, log.p_max)) == {(0.3, 0.2, 0.05)} and log.mse.notna().all()


def test_models_without_a_needed_tensor_are_named(spark, root, out_dir):
    tensors = read_table(spark, root, "model_tensors")
    assert models.model_load_latest(spark, root).count() > 0
    tensors.where("not (model = 'gcn2_graph' and tensor = 'conv2.bias')").write.parquet(f"{out_dir}/model_tensors.parquet")
    with pytest.raises(model_store.MissingTensorError, match="gcn2_graph: conv2.bias"):
        models.model_load_latest(spark, out_dir)
