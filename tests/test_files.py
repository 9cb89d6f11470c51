"""CSV files with different headers, and members of zip archives."""

import io
import zipfile

from tripwise.sources.csv import read_trip_csv
from tripwise.sources.tables import RAW_TRIP_SCHEMA
from tripwise.sources.zipcsv import read_zipped_trip_csv

NAMES = RAW_TRIP_SCHEMA.names


def csv_text(k, names=NAMES):
    return ",".join(names) + "\n" + ",".join(f"{n} {k}" for n in names) + "\n"


def test_headers_with_missing_foreign_and_repeated_columns(spark, tmp_path):
    (tmp_path / "a file.csv").write_text(csv_text(1))
    (tmp_path / "b.csv").write_text(csv_text(2, ["extra", *NAMES[:3], "id", "extra"]))
    (tmp_path / "empty.csv").write_text("")
    found = {tuple(r) for r in read_trip_csv(spark, str(tmp_path)).collect()}
    assert found == {tuple(f"{n} 1" for n in NAMES), (*[f"{n} 2" for n in NAMES[:3]], *[None] * 8)}


def test_members_of_one_archive_are_read_by_several_tasks(spark, tmp_path):
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("x.csv", csv_text("x"))
        archive.writestr("y.csv", csv_text("y"))
    with zipfile.ZipFile(tmp_path / "all trips.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("__MACOSX/._a.csv", "left out")
        archive.writestr("notes.txt", "left out")
        archive.writestr("deep/inner.zip", inner.getvalue())
        for k in range(4):
            archive.writestr(f"{k}.csv", csv_text(k))
    table = read_zipped_trip_csv(spark, str(tmp_path))
    assert table.rdd.getNumPartitions() == 6
    assert sorted(r.id for r in table.collect()) == [f"id {k}" for k in (*range(4), "x", "y")]
