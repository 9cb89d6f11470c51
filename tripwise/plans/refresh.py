"""Processed trips kept current as raw trips are delivered, without processing earlier deliveries again."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.features import trip_features
from tripwise.operators.validate import clean_trips, parse_timestamps
from tripwise.plans.trips import PROCESSED_COLUMNS
from tripwise.session import path_exists


class TripDeliveries:
    """A folder of deliveries that together are one table of processed trips.

    Each delivery adds a folder with the ids it brought (``ids``), the trips
    it adds (``added``) and the ids of earlier trips it withdraws
    (``withdrawn``). It counts once its row is in the table ``log``, written
    last: a delivery that failed before that leaves nothing that is read, and
    one that is repeated after it changes nothing. One job at a time may deliver.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def log(self) -> DataFrame:
        """One row per delivery: rows received, trips added and withdrawn, and the table's rows after it."""
        schema = "delivery string, folder string, received long, added long, withdrawn long, total long, done_at timestamp"
        path = os.path.join(self.root, "log")
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _parts(self, part: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.root, f, part) for f in folders])

    def trips(self) -> DataFrame:
        """The processed trips of all deliveries so far; an error before the first one."""
        folders = [r.folder for r in self.log().select("folder").collect()]
        return self._parts("added", folders).join(self._parts("withdrawn", folders), "id", "left_anti").select(*PROCESSED_COLUMNS)

    def deliver(self, name: str, raw: DataFrame, landmarks: DataFrame) -> None:
        """Add the raw trips of the delivery ``name``.

        An id seen before withdraws its earlier trip for good, even where the
        new row breaks other rules. Of earlier deliveries only ids are read.
        """
        done = self.log().orderBy("done_at").collect()
        if name in {r.delivery for r in done}:
            return
        earlier, folder = [r.folder for r in done], uuid.uuid4().hex
        write = lambda df, part: df.write.parquet(os.path.join(self.root, folder, part))
        write(parse_timestamps(raw).groupBy("id").agg(F.count("*").alias("copies")), "ids")
        ids = self._parts("ids", [folder])
        new = trip_features(clean_trips(raw), landmarks).select(*PROCESSED_COLUMNS)
        write(new.join(self._parts("ids", earlier).select("id"), "id", "left_anti").select(*PROCESSED_COLUMNS) if earlier else new, "added")
        write(self.trips().select("id").join(ids, "id", "left_semi") if earlier else ids.select("id").limit(0), "withdrawn")
        received = ids.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        added, withdrawn = (self._parts(part, [folder]).count() for part in ("added", "withdrawn"))
        total = (done[-1].total if done else 0) + added - withdrawn
        values = {"delivery": name, "folder": folder, "received": received, "added": added, "withdrawn": withdrawn, "total": total}
        row = self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast("string" if isinstance(v, str) else "long").alias(k) for k, v in values.items()],
                                                  F.current_timestamp().alias("done_at"))
        row.write.mode("append").parquet(os.path.join(self.root, "log"))
