"""wardline: hospital and intensive-care event records turned into standard,
analysis-ready tables with Spark DataFrames.

The package is organised by role:

* ``sources``   -- declared source schemas, table readers, staging, code-map access
* ``functions`` -- column expressions (time-zone conversion, unit rules, parsing)
* ``operators`` -- generic DataFrame operators (lookups, dedup, reshaping,
                   look-back and interval joins, profiling, validation)
* ``plans``     -- the table builders and analysis jobs composed from operators
* ``streaming`` -- incremental maintenance of built tables
"""

__version__ = "0.1.0"
