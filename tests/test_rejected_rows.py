"""Validation jobs store the rows they reject, with the reasons."""

from flowforge.plans import flow_records, packets


def test_rejected_rows_are_stored_with_reasons(spark, sf0001, scratch, monkeypatch):
    for module in (packets, flow_records):
        monkeypatch.setattr(module, "run_dir", lambda _, job: f"{scratch}/{job}")
    rejected = lambda job: spark.read.parquet(f"{scratch}/{job}/rejected")

    judged = packets.flow_validity(spark, sf0001)
    dropped = rejected("flow_validity").select("session_id", "kept", "reason")
    assert dropped.exceptAll(judged.where("not kept")).isEmpty() and dropped.count() == judged.where("not kept").count()

    fields = {r.field: r.n_invalid for r in packets.packet_field_validation(spark, sf0001).collect() if r.n_invalid}
    stored = rejected("packet_field_validation").selectExpr("explode(invalid_fields) as field").groupBy("field").count()
    assert {r["field"]: r["count"] for r in stored.collect()} == fields

    per_file = {r.csv_file: r.n_dropped for r in flow_records.flow_csv_validation(spark, sf0001).collect() if r.n_dropped}
    stored = rejected("flow_csv_validation").where("size(reasons) > 0").groupBy("csv_file").count()
    assert {r["csv_file"]: r["count"] for r in stored.collect()} == per_file
