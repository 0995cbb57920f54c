"""Boosting with early stopping on a small made-up table."""

from cashcast.operators import boosting, evaluation as ev
from cashcast.operators.boosting import boost, should_stop
from cashcast.operators.models import ModelSettings


def test_stops_after_rounds_without_gain():
    assert not should_stop([1.0, 0.9, 0.8], 0.01, 3)
    assert not should_stop([1.0, 1.0, 1.0, 0.98], 0.01, 3)
    assert should_stop([1.0, 0.995, 0.999, 0.992], 0.01, 3)


def test_boosting(spark):
    """The error falls, the kept model gives the kept round's error, and watched rows change no fitted one."""
    schema = "due_per_month double, collected_per_month double, inv_company_weight double"
    rows = [(1 / (1 + n % 5), 0.8 / (1 + n % 5), 1.0 + n % 2) for n in range(200)]
    fitted, watched = spark.createDataFrame(rows, schema), spark.createDataFrame(rows[:40], schema)
    settings = ModelSettings()
    model, rounds = boost(fitted, watched, settings, max_rounds=4)
    assert [r[:3] for r in rounds] == [(n, 200, 40) for n in range(1, 5)] and rounds[3][4] < rounds[0][4]
    found = ev.regression_metrics(model.predict(watched), "collected_per_month", "predicted_rate", "inv_company_weight").first()
    assert abs(found["mae"] - min(r[4] for r in rounds)) < 1e-9
    other = boost(fitted, spark.createDataFrame([(0.5, 9.0, 1.0)], schema), settings, max_rounds=2)[1]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(rounds, other))
    assert boost(fitted, watched.limit(0), settings) == (None, [])


def test_rows_alike_are_boosted_as_one(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(boosting, "cut_lineage", lambda df, name: stored.append(df.count()) or df)
    rows = spark.createDataFrame([(1 / (1 + n % 5), 0.5, 1.0) for n in range(200)], "due_per_month double, collected_per_month double, inv_company_weight double")
    assert boost(rows, rows, ModelSettings(), max_rounds=1)[1][0][:3] == (1, 200, 200)
    assert stored == [10]
