"""farebox: trip and ride-event analytics on Spark DataFrames, Spark SQL, MLlib and Structured Streaming.

Every job is a function from DataFrames to a DataFrame, plus a thin runner that takes table locations
as arguments.  Subpackages:

- ``sources``    readers for trip tables, raw CSV lines, external tables, databases and the catalog
- ``sinks``      table, lake, database and single-file writers
- ``functions``  column expressions shared by the jobs (codes, keys, labels, parsing)
- ``operators``  reusable relational building blocks (keyed dedup, sized broadcast, interval join,
                 chunked prefix scans, exact quantiles, bucketed sessions)
- ``plans``      the jobs: staging, warehouse, reports, data checks, ingest, layout, tip model
- ``streaming``  ride-topic decoding, stateful counts, windows, stream joins and sinks
"""

from farebox.session import configure

__all__ = ["configure"]
