import pytest

from topicflow.operators import metrics
from topicflow.operators.labels import ClassList

# Rows are true classes 0..4, columns predicted classes 0..4.
MATRIX = [
    [12, 1, 5, 3, 0],
    [1, 16, 3, 1, 0],
    [0, 0, 20, 0, 1],
    [1, 0, 2, 18, 0],
    [0, 1, 4, 3, 13],
]


@pytest.fixture()
def confusion(spark):
    rows = [(float(i), float(j), n) for i, row in enumerate(MATRIX) for j, n in enumerate(row) if n]
    return spark.createDataFrame(rows, "label DOUBLE, prediction DOUBLE, n BIGINT")


def test_accuracy_and_weighted_f1(confusion):
    acc = metrics.accuracy(confusion).first()
    assert (acc["n_rows"], acc["n_correct"]) == (105, 79)
    assert acc["accuracy"] == pytest.approx(0.752381, abs=1e-6)
    assert metrics.weighted_f1(confusion).first()["weighted_f1"] == pytest.approx(0.751793, abs=1e-6)


def test_precision_and_recall_are_standard(confusion):
    precision = {r["label"]: r["precision"] for r in metrics.precision_by_class(confusion).collect()}
    recall = {r["label"]: r["recall"] for r in metrics.recall_by_class(confusion).collect()}
    assert precision == pytest.approx({0.0: 12 / 14, 1.0: 16 / 18, 2.0: 20 / 34, 3.0: 18 / 25, 4.0: 13 / 14})
    assert recall == pytest.approx({c: d / 21 for c, d in zip([0.0, 1.0, 2.0, 3.0, 4.0], [12, 16, 20, 18, 13])})


def test_report_lists_every_class_and_zero_denominators(spark):
    confusion = spark.createDataFrame([(0.0, 0.0, 3), (0.0, 1.0, 1)], "label DOUBLE, prediction DOUBLE, n BIGINT")
    classes = ClassList((0, 1, 2), ("a", "b", "c"))
    rows = {r["label"]: r for r in metrics.class_report(confusion, classes).collect()}
    assert set(rows) == {0.0, 1.0, 2.0}
    assert rows[1.0]["precision"] == 0.0 and rows[1.0]["recall"] == 0.0 and rows[1.0]["f1"] == 0.0
    assert rows[2.0]["support"] == 0 and rows[2.0]["n_predicted"] == 0
    assert rows[0.0]["recall"] == pytest.approx(0.75)
    summary = metrics.summary(confusion).first()
    assert summary["test_rows"] == 4 and summary["accuracy"] == pytest.approx(0.75)
