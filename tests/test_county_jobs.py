"""County regression jobs that work on sums, networks or files, against plain NumPy on the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from kiln.operators import networks
from kiln.plans import county, county_files, county_linear, county_models
from kiln.session import read_table
from kiln.sources import model_store


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def rows(spark, root):
    """Labelled current rows with what splits and folds depend on."""
    current = county.labelled(county.current_rows(spark, root))
    return current.withColumn("split", county.split_column()).withColumn(
        "u", F.conv(F.substring(F.md5(F.concat(F.lit("100:"), F.col("record_id").cast("string"))), 1, 8), 16, 10).cast("long")
    ).toPandas()


def test_error(x, y, x_test, y_test):
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    return np.mean((y_test - beta[0] - x_test @ beta[1:]) ** 2)


test_error.__test__ = False


def names_of(spark, root):
    return county.candidate_features(read_table(spark, root, "county_records"))


def test_later_years_change_no_earlier_result(spark, root, out_dir):
    records = read_table(spark, root, "county_records")
    records.where("report_year <= 2022").write.parquet(f"{out_dir}/county_records.parquet")
    some = {r.report_year: r for r in county_linear.county_yearly_backtest(spark, out_dir).collect()}
    every = {r.report_year: r for r in county_linear.county_yearly_backtest(spark, root).collect()}
    assert sorted(some) == [2020, 2021, 2022]
    for year, r in some.items():
        assert r.features == every[year].features and r.mse == pytest.approx(every[year].mse, rel=1e-9)


def plain_l1(x, y, fold):
    """Columns that keep a weight, by proximal gradient steps on columns of unit spread."""
    spread = x.std(axis=0)

    def path(rows, penalties):
        z, target = (x[rows] - x[rows].mean(axis=0)) / spread, y[rows] - y[rows].mean()
        gram, against = z.T @ z / len(z), z.T @ target / len(z)
        step, w = 1 / np.linalg.eigvalsh(gram)[-1], np.zeros((len(penalties), x.shape[1]))
        for _ in range(30000):
            w = w - step * (w @ gram - against)
            w = np.sign(w) * np.maximum(np.abs(w) - step * penalties[:, None] / spread, 0)
        return w / spread, x[rows].mean(axis=0), y[rows].mean()

    most = np.abs((x - x.mean(axis=0)).T @ (y - y.mean())).max() / len(y)
    penalties = np.logspace(np.log10(most), np.log10(most / 1000), 100)
    errors = np.zeros(100)
    for f in range(5):
        w, mean_x, mean_y = path(fold != f, penalties)
        errors += np.mean((y[fold == f] - mean_y - w @ (x[fold == f] - mean_x).T) ** 2, axis=1) / 5
    return path(fold >= 0, penalties[[errors.argmin()]])[0][0] != 0


def test_the_better_model_scores_and_stays(spark, root, out_dir):
    store = f"{out_dir}/models"
    first = {r.record_id: tuple(r)[1:] for r in county_linear.county_model_refresh(spark, root, store, f"{out_dir}/out").collect()}
    again = {r.record_id: tuple(r)[1:] for r in county_linear.county_model_refresh(spark, root, store).collect()}
    assert {k: v[1] for k, v in again.items()} == pytest.approx({k: v[1] for k, v in first.items()}, rel=1e-9)
    log = spark.read.parquet(f"{store}-log").toPandas()
    trained = county.county_linear_train(spark, root, out=f"{out_dir}/plain").first()
    assert {v[0] for v in first.values()} == {True} and log.retrained_mse.tolist() == pytest.approx([trained.mse] * 2, rel=1e-6)
    assert spark.read.parquet(store).select("version").distinct().count() == log.retrained.sum()
    assert spark.read.parquet(f"{out_dir}/out").count() == len(first)


def test_effects_add_up_to_the_mean_prediction(spark, root):
    found = county_linear.county_drift_report(spark, root).toPandas()
    model = model_store.load_latest(read_table(spark, root, "model_tensors"), "linear_county")
    new = county.unlabelled(county.current_rows(spark, root)).toPandas().merge(county.county_linear_score(spark, root).toPandas())
    for year, part in new.groupby("report_year"):
        mine = found[found.report_year == year].set_index("feature")
        assert model["intercept"].vals[0] + mine.effect.sum() == pytest.approx(part.predicted_target_death_rate.mean())
        for i, c in enumerate(model["features"].names):
            x, scale = part[c].astype(float), model["scaler_scale"].vals[i]
            assert mine.missing_ratio[c] == pytest.approx(x.isna().mean()) and mine.n[c] == len(x)
            assert mine["shift"][c] == pytest.approx((x.mean() - model["scaler_mean"].vals[i]) / scale)
            assert mine.spread[c] == pytest.approx(x.std(ddof=0) / scale)


def test_nothing_to_fit_is_an_error(spark, root, out_dir):
    read_table(spark, root, "county_records").where("false").write.parquet(f"{out_dir}/county_records.parquet")
    with pytest.raises(ValueError, match="no feature"):
        county_linear.county_linear_train_reduced(spark, out_dir)
    assert county_linear.county_yearly_backtest(spark, out_dir).count() == 0


def scaled_inputs(spark, root):
    """Standardised inputs of the rows to score, by record; missing cells are 0."""
    model = model_store.load_latest(read_table(spark, root, "model_tensors"), "mlp_16_county")
    new = county.unlabelled(county.current_rows(spark, root)).toPandas()
    z = (new[model["features"].names].astype(float).to_numpy() - model["scaler_mean"].vals) / model["scaler_scale"].vals
    return dict(zip(new.record_id, np.nan_to_num(z)))


def test_networks_of_every_depth_match_the_formula(spark, root, out_dir):
    found = county_models.county_deep_network_score(spark, root, out=out_dir).collect()
    inputs = scaled_inputs(spark, root)
    assert len(found) == 4 * len(inputs) == spark.read.parquet(out_dir).count()
    assert spark.read.parquet(out_dir).columns[:2] == ["predicted_target_death_rate", "model"]
    widths = {"mlp_16": [16], "mlp_30_8": [30, 8], "mlp_30_16_8": [30, 16, 8], "mlp_30_16_8_4": [30, 16, 8, 4]}
    for r in found:
        h = list(inputs[r.record_id])
        for level, width in enumerate([*widths[r.model], 1]):
            h = [sum(((7 * o + 3 * i + 5 * level) % 11 - 5) / 16 * v for i, v in enumerate(h)) + (o % 3 - 1) / 8 for o in range(width)]
            if level < len(widths[r.model]):
                h = [max((v - (o % 5 - 2) / 8) / ((1 + o % 2) / 16 + 1e-5) ** 0.5 + o % 2 / 4, 0) for o, v in enumerate(h)]
        assert r.predicted_target_death_rate == pytest.approx(h[0], rel=1e-9, abs=1e-9)


def test_saved_weights_take_the_place_of_stand_ins(spark, root):
    saved = county_models.saved_networks(read_table(spark, root, "model_tensors"), {"mlp_16": "mlp_16_county"})
    deep = {r.record_id: r[2] for r in county_models.county_deep_network_score(spark, root, saved).collect()}
    plain = {r.record_id: r[1] for r in county.county_mlp_score(spark, root).collect()}
    assert deep == pytest.approx(plain, rel=1e-9)


def test_network_layers_are_counted_from_tensor_names():
    assert networks.hidden_layers(networks.tensor_names(3)) == 3 and networks.hidden_layers([]) == 0


def test_every_saved_version_is_ranked(spark, root, out_dir):
    found = {(r.model, r.version): r for r in county_models.county_saved_model_compare(spark, root).collect()}
    assert len(found) == 5 and [r.position for r in sorted(found.values(), key=lambda r: r.mse)] == [1, 2, 3, 4, 5]
    for job, model in ((county.county_linear_evaluate, "linear_county"), (county.county_mlp_evaluate, "mlp_16_county")):
        newest, alone = found[max(k for k in found if k[0] == model)], job(spark, root).first()
        assert (newest.n, newest.mse, newest.r2) == pytest.approx((alone.n, alone.mse, alone.r2), rel=1e-9)
    tensors = read_table(spark, root, "model_tensors")
    oldest = min(v for m, v in found if m == "linear_county")
    broken = tensors.withColumn("vals", F.when(~((F.col("version") == oldest) & (F.col("tensor") == "coef")), F.col("vals")))
    broken.write.parquet(f"{out_dir}/model_tensors.parquet")
    read_table(spark, root, "county_records").write.parquet(f"{out_dir}/county_records.parquet")
    left = {(r.model, r.version): r for r in county_models.county_saved_model_compare(spark, out_dir, f"{out_dir}/report").collect()}
    assert set(found) - set(left) == {("linear_county", oldest)}
    assert all(r.mse == pytest.approx(found[k].mse, rel=1e-9) for k, r in left.items())
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/report").collect()] == [("linear_county", oldest, "coef")]


def test_cells_of_a_delivered_file_never_shift(spark, root, tmp_path):
    """The file is made up; its place names hold commas, quotes and spaces."""
    tensors = read_table(spark, root, "model_tensors")
    model = model_store.load_latest(tensors, "linear_county")
    names = model["features"].names
    cells = [["1.5"] * len(names), ["", "n/a", " 7 ", "1e1", "NaN", "-.5"][:len(names)] + ["2"] * (len(names) - 6)]
    places = ['"Marlowe County, ""West"", X"', '" a,b"']
    path = tmp_path / "new.csv"
    path.write_text("record_id,geography," + ",".join(n.upper() for n in names) + "\n" + "".join(
        f"{i},{place},{','.join(row)}\n" for i, (place, row) in enumerate(zip(places, cells))))
    found = county_files.score_county_file(spark, str(path), tensors, out=str(tmp_path / "out")).orderBy("record_id").collect()
    values = [[1.5] * len(names), [None, None, None, 10.0, None, -0.5] + [2.0] * (len(names) - 6)]
    for r, row in zip(found, values):
        z = [0 if v is None else (v - m) / s for v, m, s in zip(row, model["scaler_mean"].vals, model["scaler_scale"].vals)]
        assert r.predicted_target_death_rate == pytest.approx(model["intercept"].vals[0] + np.dot(model["coef"].vals, z))
    assert [(r.record_id, r.unreadable, r.version) for r in found] == [(0, 0, model.version), (1, 3, model.version)]
    written = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "out"))
    assert written.columns[:3] == ["predicted_target_death_rate", "record_id", "geography"]
    assert {r.geography for r in written.collect()} == {'Marlowe County, "West", X', " a,b"}
    with pytest.raises(ValueError, match="20000101_000000"):
        county_files.score_county_file(spark, str(path), tensors, "20000101_000000")
    path.write_text("record_id,geography\n1,x\n")
    with pytest.raises(ValueError, match=f"{names[0]}.*{names[-1]}"):
        county_files.score_county_file(spark, str(path), tensors)
