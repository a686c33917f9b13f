"""stridekit: GPS activity-log analytics on Apache Spark.

Raw location fixes from phone loggers become an enriched point table (one point
per athlete and second, grouped into local-date tracks with segment distance,
duration and speed), and every report - session statistics, calendars, routes,
profiles, rollups, data-quality audits - is a DataFrame job over that table.

Sub-packages:

* ``sources``   - reading stored tables, raw uploaded CSV lines and CSV folders;
                  writing and merging the fix store.
* ``functions`` - column expressions: time rounding and localisation, unit
                  factors, strict means, geodesic distance, printf formatting.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

# UDFs and grouped-map functions defined in this package are shipped to the
# Python workers by value, so executors need not have the package installed.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # an older cloudpickle without by-value registration
    pass
