"""The fitted steps as a pyspark.ml Pipeline."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from seastate.ml import CellClimatology, FeatureScaler, NetworkRegressor
from seastate.sources.tables import run_settings


def test_pipeline_fits_and_scores(spark, sf001):
    s = run_settings(spark, sf001, 102)
    from seastate.plans.baseline import features
    from seastate.operators.cleaning import temporal_split
    rows = temporal_split(features(spark, sf001), s)
    pipe = Pipeline(stages=[
        CellClimatology(), FeatureScaler(s.features, s.target),
        NetworkRegressor(len(s.features), s.widths, s.head_width, epochs=3, batch_size=64, patience=2, seed=s.seed),
    ])
    model = pipe.fit(rows)
    scored = model.transform(rows.where(F.col("split") == "test"))
    got = scored.agg(F.count("y_pred").alias("n"), F.avg((F.col("y_pred") - F.col("_y")) ** 2).alias("mse")).first()
    assert got.n > 0 and got.mse is not None
    assert len(model.stages[-1].history) == 3
