"""Tests comparing model training for serving with training for evaluation."""

from claimscope.ml.experiment import train_model
from claimscope.ml.model import SCORE_COLUMNS
from claimscope.schemas import FEATURES, LABEL


def test_serving_run_fits_same_model_and_stores_only_training_scores(spark):
    feature_exprs = (
        f"double(xxhash64(id, '{name}') % 100) AS {name}" for name in FEATURES
    )
    df = spark.range(500).selectExpr(
        "id AS row_id", f"int(id % 10 = 0) AS {LABEL}", *feature_exprs
    )
    serving_run, eval_run = (
        train_model(df, trees=5, score_test=score_test) for score_test in (False, True)
    )
    assert serving_run.model.forest == eval_run.model.forest
    assert serving_run.model.threshold == eval_run.model.threshold
    assert (
        serving_run.scored.columns == list(SCORE_COLUMNS)
        and serving_run.scored.count() == 400
    )
