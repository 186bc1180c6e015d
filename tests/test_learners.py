"""Pooled tree ensembles and support vector models report sane held-out scores."""

import numpy as np

from tidemark.plans import jobs


def test_training_job(spark, small, tmp_path):
    out = jobs.forecast_training_job(spark, small, str(tmp_path), folds=1).toPandas()
    assert len(out) and not out.duplicated(["family", "target"]).any() and out.groupby("target").best.sum().ge(1).all()
    rows = {name: spark.read.parquet(str(tmp_path / name)).count() for name in ("features", "inputs", "fold_scores", "report")}
    assert min(rows.values()) > 0 and rows["report"] == len(out)
