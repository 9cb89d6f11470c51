"""Fitting, ranking, saving, logging and scoring, with models made small for the tests."""

import gc
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripwise.plans import training


def test_linear_fit_keeps_the_mean(spark, data_dir):
    model, trips = training.full_linear_model(spark, f"{data_dir}/sf0.001")
    means = model.transform(trips).agg(F.avg("prediction"), F.avg("log_trip_duration")).first()
    assert means[0] == pytest.approx(means[1], abs=1e-6)


def made_up_steps(spark):
    """Made-up rows whose target steps with a number and with one of three codes, plus noise."""
    return spark.range(3000, numPartitions=3).withColumn("x", F.rand(1)).withColumn("code", (F.col("id") % 3).cast("int")).withColumn(
        "y", F.floor(F.col("x") * 4) + F.when(F.col("code") == 1, 3).otherwise(0) + F.randn(2) / 10).withColumn("held", F.col("id") % 5 == 0).checkpoint()
