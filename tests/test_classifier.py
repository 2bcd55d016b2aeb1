"""Attack classification: predictions for unseen flows, reruns and tables of one row."""

from flowforge.operators import classifier


def flows_of(spark, n):
    return spark.range(n).selectExpr("cast(id as string) as session_id", "if(id % 3 = 0, 'DoS', 'Normal') as label",
                                     "if(id % 3 = 0, 900.0, 10.0) + id % 7 as rate", "if(id % 5 = 0, null, id) as noise")


def test_labels_are_told_from_other_flows(spark):
    told, model = classifier.cross_predict(flows_of(spark, 90), "session_id", "label", ["rate", "noise"])
    told = told.cache()
    assert told.count() == 90 and told.where("label = predicted_label and confidence between 0.5 and 1").count() == 90
    assert {(r.label, r.flows, r.precision, r.recall) for r in classifier.quality(told, "label").collect()} == {
        ("DoS", 30, 1.0, 1.0), ("Normal", 60, 1.0, 1.0)}
    assert model is not None


def test_one_flow_has_no_prediction(spark):
    told, _ = classifier.cross_predict(flows_of(spark, 1), "session_id", "label", ["rate"])
    assert [tuple(r) for r in told.collect()] == [("0", "DoS", None, None)]
