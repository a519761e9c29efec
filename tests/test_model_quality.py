"""Held-out accuracy of the purchase and day models with their full settings."""

from pyspark.sql import functions as F

from cadence.operators import dataset as ds
from cadence.plans import runs


def test_day_model_beats_the_training_mean(shop):
    split = ds.split_offline(shop)
    mean = split.where(F.col("part") == "train").agg(F.avg("day")).first()[0]
    scored = runs.train_day_regressor(shop)
    mse, base = scored.agg(F.avg((F.col("pred_day") - F.col("day")) ** 2),
                           F.avg((F.lit(mean) - F.col("day")) ** 2)).first()
    assert mse < base
    assert scored.count() == split.where(F.col("part") == "valid").count()


def test_day_model_of_buyers_beats_their_mean(shop):
    split = ds.split_offline(shop)
    mean = split.where((F.col("part") == "train") & (F.col("buy") == 1)).agg(F.avg("day")).first()[0]
    scored = runs.train_day_regressor(shop, buyers_only=True).where("buy = 1")
    mse, base = scored.agg(F.avg((F.col("pred_day") - F.col("day")) ** 2), F.avg((F.lit(mean) - F.col("day")) ** 2)).first()
    assert mse < base
