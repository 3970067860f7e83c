"""civicstar: campaign-finance ETL, data-quality checks and pivot analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``civicstar.sources``   - landed feed files, ZIP archives, CSV/JSON/Parquet sources.
* ``civicstar.sinks``     - full-refresh tables, views, Parquet/CSV/JSON exports.
* ``civicstar.operators`` - keys, lookups, cleaning, filters, measures, pivots,
  nested data, data-quality checks and profiles.
* ``civicstar.functions`` - derived attributes (dates, text, hashes, UUIDs, arrays, maps).
* ``civicstar.plans``     - the campaign-finance star schema and the jobs built on it.
* ``civicstar.streaming`` - continuous ingest of landed feed files.
"""

__version__ = "0.1.0"
