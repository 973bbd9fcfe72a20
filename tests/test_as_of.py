"""Jobs as of a past date: what is dated or written later changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators.boosting import BoosterParams
from riskloom.operators.model import StackParams
from riskloom.plans import model_jobs
from riskloom.sources.tables import DEFAULT_EVENTS, FEATURE_ROWS, read_table

AS_OF = "2024-06-01 00:00:00"


def test_back_test_ignores_rows_written_later(spark, small_dir):
    quick = BoosterParams(trees=2, depth=2)
    run = model_jobs.ModelRun(spark, small_dir, StackParams(learner_a=quick, learner_b=quick))
    rows, events = (read_table(spark, small_dir, t) for t in (FEATURE_ROWS, DEFAULT_EVENTS))
    late = rows.withColumn("created_at", F.lit("2024-06-20").cast("timestamp_ntz")).withColumn(
        "txn_count_24h", F.lit(999).cast(rows.schema["txn_count_24h"].dataType))
    got = model_jobs.score_as_of(run, rows, events, model_jobs.BACK_TEST_AS_OF)
    again = model_jobs.score_as_of(run, rows.unionByName(late), events, model_jobs.BACK_TEST_AS_OF)
    assert got.count() > 0 and got.exceptAll(again).isEmpty() and again.exceptAll(got).isEmpty()
    assert got.where("outcome_date <= DATE'2024-06-15'").isEmpty()
