"""Tests that answer models keep the number of rows per task bounded as the survey grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveywaves import session
from surveywaves.models.answer_models import predict_band
from tests.compare import rows
from tests.made_up import make_small_survey


def test_feature_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 50)
    survey = make_small_survey(spark, ["x", "y"], [("a", "1"), ("b", "2")] * 200)
    predictions_df = predict_band(survey, ["x"], survey.answer("y").cast("int"), [1, 2])
    partition_sizes = [
        size for _, size in rows(predictions_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100
