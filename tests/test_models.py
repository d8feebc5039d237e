"""Held-out quality of the two models on the largest landing folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus import jobs
from somnus.plans.model import ClinicModel


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.1"


def test_no_show_model_ranks_and_is_calibrated(spark, root):
    m = ClinicModel(spark, root)
    pred = jobs.no_show_model(spark, root)
    labels = m.stg_appointments.groupBy("appointment_id").agg(
        F.max((F.col("status") == "no_show").cast("int")).alias("y"))
    df = pred.join(labels, "appointment_id").toPandas()
    assert len(df) >= 2000
    p, y = df["no_show_probability"].to_numpy(), df["y"].to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    ranks = np.empty(len(p))
    ranks[np.argsort(p)] = np.arange(1, len(p) + 1)
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.60
    assert abs(p.mean() - y.mean()) <= 0.05


def test_severity_model_accuracy_and_recall(spark, root):
    m = ClinicModel(spark, root)
    pred = jobs.severity_model(spark, root)
    truth = (m.stg_sleep_studies.where("status = 'completed'").groupBy("study_id")
             .agg(F.min("ahi_score").alias("ahi")))
    df = pred.join(truth, "study_id").toPandas()
    assert len(df) >= 1000
    band = np.select([df.ahi < 5, df.ahi < 15, df.ahi < 30], ["normal", "mild", "moderate"], "severe")
    assert (band == df.predicted_severity.to_numpy()).mean() >= 0.75
    for b in ("normal", "mild", "moderate", "severe"):
        mask = band == b
        if mask.sum() >= 20:
            assert (df.predicted_severity.to_numpy()[mask] == b).mean() >= 0.5
