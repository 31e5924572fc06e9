"""Tests for classification metrics against hand-computed or brute-force pairwise results."""

import math
import random

import pytest
from support import records
from claimscope.ml.contamination import contamination_thresholds

CONFUSION_MATRIX_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"


def test_scores_equal_to_threshold_are_not_flagged(table):
    scores = [1.0, math.nextafter(1, 2), 3.0, 3.0, 3.0]
    flags_df = table(
        "anomaly_score double, is_rule_flagged boolean",
        [(score, True) for score in scores],
    )
    threshold_rows = records(
        contamination_thresholds(flags_df, [0, 10, 500, 900]), "per_mille"
    )
    assert [row["flagged_count"] for row in threshold_rows] == [0, 1, 2, 2]
