"""panelkit: Spark DataFrame operators and jobs for geographic public-health time series.

The library turns raw surveillance feeds (hospital capacity, deaths, test positivity,
cases, county admissions, wastewater, respiratory hospitalisation rates) into aligned
(date, place) panels and report-ready extracts.  Everything is expressed with built-in
Spark SQL expressions so Catalyst can push filters and prune columns down to the scan.

Sub-packages:

* ``functions``  column expressions (NULL-aware sums, code padding, labels, dates)
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins, rollups,
  windows, calendars, reshaping, graph components)
* ``sources``    feed contracts, table/CSV readers and CSV extract writers
* ``plans``      the jobs: state, county and respiratory pipelines, data-quality
  reports and analyses, each with a ``run_*`` entry point taking (spark, root)
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
