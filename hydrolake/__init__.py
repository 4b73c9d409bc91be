"""hydrolake: Spark jobs for a hydrological and weather sensor network.

The package turns the raw inputs of a sensor network (a station sheet, a
sensor catalog fetched from a web service, and the CSV responses of a
historical backfill) into typed Parquet tables, and runs the analyses that
hydrologists read on top of them: period rollups per station, province and
basin, a dense station-by-hour table, rainfall statistics, data-quality
audits and spatial products.

Layout:

* ``registry``   the eleven metrics, their routing codes and file layouts.
* ``sources``    readers and writers of raw inputs and stored tables.
* ``functions``  column expressions (parsing, time periods, geodesy, text).
* ``operators``  DataFrame -> DataFrame transformations.
* ``plans``      jobs and queries that wire sources to operators.
* ``streaming``  Structured Streaming versions of the ingest and its views.
"""

__version__ = "0.1.0"
