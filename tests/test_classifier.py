"""The brewery type model beats always guessing the most common type on held-out rows."""

from pyspark.sql import functions as F

from malthouse.operators import classify
from malthouse.plans import reports
from malthouse.plans.history import current_state


def test_held_out_accuracy_beats_majority(spark, sf001):
    labelled = current_state(spark, sf001).where(~classify.type_is_missing(F.col("brewery_type")))
    counts = [r["count"] for r in labelled.groupBy("brewery_type").count().collect()]
    majority = max(counts) / sum(counts)
    assert classify.held_out_accuracy(labelled) > majority


def test_predictions_cover_missing_types(spark, data_root):
    out = reports.brewery_type_classifier(spark, f"{data_root}/odd")
    rows = out.collect()
    assert all(r.predicted_type for r in rows)
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)
