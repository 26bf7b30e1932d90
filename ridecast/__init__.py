"""ridecast: origin-destination ride demand analytics and forecasting on Spark.

From raw ride orders the library counts hourly demand per route, cleans and clips it, encodes ids
into dense codes, attaches calendar, zone-cluster and historical demand features, draws repeatable
validation samples, profiles the data and trains boosted-tree forecasts. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own relational operators, so Catalyst plans
it and it scales with the cluster.

Subpackages:

* ``sources``   - declared table schemas, readers, CSV (GBK) round trips, saved intermediate tables
* ``functions`` - column expressions: calendar parsing, dayparts, clamping, ratios, hashing
* ``operators`` - demand cells, reports, cleaning, dictionaries, features, sampling, profiling,
  approximate summaries, ingestion, zone clustering, models and metrics
* ``plans``     - end-to-end jobs that read a data folder and compose the operators
* ``streaming`` - Structured Streaming versions of the cell, dedup and departure counts, and streamed forecasts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
