"""streamtherm: quality-checked stream and air temperature series on Spark.

The library turns raw logger downloads (stored as text lines), reviewers'
decision logs and a multi-year archive into cleaned, regular, shareable
time series for every site at once.  Every operator is a plain function
from DataFrames to DataFrames, so jobs compose with ``DataFrame.transform``
and Catalyst sees one plan from the Parquet scans to the sink.

Packages:

* ``functions``  column expressions: text fields, timestamps, site codes, calendars
* ``sources``    table loading and the logger-text reader
* ``operators``  table-level operators: decisions, catalog, grid, splice, edits,
                 quality reports, resampling, archive maintenance, sinks
* ``plans``      end-to-end jobs, one function per named query
* ``streaming``  incremental and Structured Streaming ingest
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
