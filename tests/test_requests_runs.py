"""Request validation and the tracking-store parser, on hand-built rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripwise.operators import requests as rq
from tripwise.operators import runs as rn

T0 = dt.datetime(2016, 7, 1, 8, 0)
BASE = ('"pickup_datetime": "2016-06-01T08:30:00", "pickup_longitude": -73.9855, "pickup_latitude": 40.758, '
        '"dropoff_longitude": -73.9772, "dropoff_latitude": 40.7527')


def requests(spark, payloads):
    return spark.createDataFrame([(i, T0, p) for i, p in enumerate(payloads)],
                                 "request_id bigint, received_at timestamp_ntz, payload string")


def test_validation_reasons(spark):
    # Made-up request bodies covering defaults, bad fields and broken JSON.
    payloads = [
        "{" + BASE + "}",
        "{" + BASE + ', "passenger_count": 0}',
        "{" + BASE + ', "store_and_fwd_flag": "ABC"}',
        "{" + BASE + ', "store_and_fwd_flag": "\\ty "}',
        "{" + BASE.replace('"2016-06-01T08:30:00"', '"2016-06-01 08:30:00+02:00"') + "}",
        "{" + BASE.replace('"2016-06-01T08:30:00"', "1464769800") + "}",
        '{"pickup_datetime": "2016-06-01T08:30:00"',
        None,
        "[1, 2]",
        "{" + BASE + ', "passenger_count": "4", "vendor_id": 3, "note": "' + "x" * 500 + '"}',
        "{" + BASE.replace('-73.9855', '"-73.9855"') + ', "passenger_count": null}',
    ]
    rows = rq.checked_requests(requests(spark, payloads)).orderBy("request_id").collect()
    assert [r["valid"] for r in rows] == [True, False, False, True, True, False, False, False, False, True, True]
    assert all((r["reason"] is None) == r["valid"] for r in rows)
    assert rows[0]["passenger_count"] == 1 and rows[0]["vendor_id"] == 1 and rows[0]["store_and_fwd_flag"] == "N"
    assert rows[3]["store_and_fwd_flag"] == "Y"
    assert str(rows[4]["pickup_datetime"]) == "2016-06-01 08:30:00"
    assert rows[9]["passenger_count"] == 4 and rows[9]["vendor_id"] == 3
    assert rows[10]["pickup_longitude"] == -73.9855 and rows[10]["passenger_count"] == 1


def test_flag_normalization(spark):
    payloads = ["{" + BASE + f', "store_and_fwd_flag": {v}}}' for v in ['" y "', '"n\\t"', '"yes"', '""', "1", '"\\u00a0Y"']]
    payloads.append("{" + BASE + "}")
    rows = rq.normalize_flag(requests(spark, payloads)).orderBy("request_id").collect()
    assert [r["store_and_fwd_flag"] for r in rows] == ["Y", "N", None, None, None, "Y", "N"]
    assert rows[-1]["raw_flag"] is None and rows[-1]["flag_valid"]


def write_tree(root, files):
    for path, content in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w") as fh:
            fh.write(content)


def test_run_store(spark, tmp_path):
    # A made-up tracking store with quoting, a repeated key, a trash experiment and odd metrics.
    write_tree(str(tmp_path), {
        "1/a/meta.yaml": "run_id: a\nstatus: 3\nrun_name: 'first'\nstatus: 4\n  indented: x\nexperiment_id: \"1\"\n",
        "1/a/metrics/rmse_sec": "1 5.0 9\n2 7.0 0\n\n",
        "1/a/metrics/rmsle": "",
        "1/a/tags/mlflow.source.git.commit": "0123456789abcdef\n",
        "1/b/meta.yaml": "run_id: b\nstatus: FINISHED\n",
        "1/b/tags/mlflow.runName": "  second \n",
        "1/b/metrics/rmse_sec": "1 abc 0\n",
        "1/c/meta.yaml": "status: 3\n",
        "1/d/meta.yaml": "run_id: d\nstatus: 7\n",
        "1/d/metrics/rmse_sec": "1 2.0 0\n",
        ".trash/e/meta.yaml": "run_id: e\n",
        "1/meta.yaml": "name: exp\n",
    })
    from tripwise.plans import runs as plan
    table = {r["run_dir"]: r for r in plan.tracked_runs(spark, str(tmp_path)).collect()}
    assert set(table) == {"a", "b", "d"}
    a = table["a"]
    assert (a["status"], a["run_name"], a["git_commit"], a["rmse_sec"], a["rmsle"]) == \
        ("FAILED", "first", "0123456789ab", "7.0", None)
    assert (table["b"]["run_name"], table["b"]["status"], table["b"]["experiment_id"]) == ("second", "FINISHED", "1")
    assert table["d"]["status"] == "7"
    ranked = [r["run_dir"] for r in plan.ranked_runs(spark, str(tmp_path)).orderBy("position").collect()]
    assert ranked == ["d", "a", "b"]


def test_flag_text_and_its_verdict_are_separate(spark):
    # Payloads made up for this test.
    good = ('{"pickup_datetime": "2016-07-01 10:00:00", "pickup_longitude": -73.9, "pickup_latitude": 40.7, '
            '"dropoff_longitude": "-7.39e001", "dropoff_latitude": 40.8, "store_and_fwd_flag": "%s"}')
    rows = requests(spark, [good % " y ", good % "ABC", None, '{"pickup'])
    plain = rq.validate_requests(rows).orderBy("request_id").collect()
    assert [(r["valid"], r["store_and_fwd_flag"], r["passenger_count"], r["vendor_id"]) for r in plain] == [
        (True, " y ", 1, 1), (True, "ABC", 1, 1), (False, None, None, None), (False, None, None, None)]
    joint = rq.checked_requests(rows).orderBy("request_id").collect()
    assert [(r["valid"], r["store_and_fwd_flag"]) for r in joint] == [(True, "Y"), (False, None), (False, None), (False, None)]


def test_run_store_keeps_files_with_hidden_names(spark, tmp_path):
    run = tmp_path / "exp" / "r1"
    for name, text in {"meta.yaml": "run_id: r1\n", "params/_depth": "8", "params/.rate": "0.1", "metrics/r2": "1 0.5 0\n"}.items():
        (run / name).parent.mkdir(parents=True, exist_ok=True)
        (run / name).write_text(text)
    entries = rn.store_entries(rn.read_store_files(spark, str(tmp_path))).collect()
    assert {(r["kind"], r["key"]) for r in entries} == {("meta", "run_id"), ("param", "_depth"), ("param", ".rate"), ("metric", "r2")}


def test_trip_csv_columns_are_matched_by_name(spark, tmp_path):
    from tripwise.sources.csv import read_trip_csv
    from tripwise.sources.tables import RAW_TRIP_SCHEMA
    from tripwise.sources.zipcsv import read_raw_trip_folder
    names = RAW_TRIP_SCHEMA.fieldNames()
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(f"{n} 1" for n in names) + "\n")
    (tmp_path / "b.csv").write_text(",".join(names[::-1]) + "\n" + ",".join(f"{n} 2" for n in names[::-1]) + "\n")
    want = {tuple(f"{n} {k}" for n in names) for k in (1, 2)}
    for table in (read_trip_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]), read_raw_trip_folder(spark, str(tmp_path))):
        assert table.columns == names and {tuple(r) for r in table.collect()} == want


def test_only_finished_runs_meet_in_the_report_task(spark, tmp_path, monkeypatch, capsys):
    from tripwise.plans import runs as plan
    # A made-up run.
    write_tree(str(tmp_path), {"1/meta.yaml": "name: e\n", "1/r/meta.yaml": "run_id: r\nstatus: 3\n"})
    monkeypatch.setattr(plan, "write_csv_report", lambda report, path: report.explain())
    monkeypatch.setattr(plan, "read_csv_report", lambda *_: None)
    plan.run_report_roundtrip(spark, str(tmp_path), "unused")
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
