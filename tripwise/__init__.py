"""Trip-duration analytics on Spark.

Raw taxi trips are validated and enriched with spatial and calendar
features, duration models are trained and compared with MLlib, trip
requests are scored from tables or streams, and served traffic is
monitored for data quality, prediction quality and drift.

Sub-packages:

* ``functions``  -- ``Column -> Column`` scalar builders (parsing, geometry, calendar).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (cleaning, features, metrics, drift ...).
* ``sources``    -- readers and writers (CSV, zipped CSV, Parquet, tracking-store trees).
* ``plans``      -- end-to-end jobs composed from the operators.
* ``streaming``  -- Structured Streaming versions of the scoring and monitoring jobs.
"""

__version__ = "0.1.0"
