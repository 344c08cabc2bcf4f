"""strata: a layered (raw -> typed -> reporting) retail warehouse on Apache Spark.

Raw CRM and ERP CSV feeds are streamed into text-only raw tables, rebuilt into
typed tables by native DataFrame expressions, and summarised into a reporting
layer. Subpackages:

* ``functions`` - column expressions (parsing, clean-up, amount repair)
* ``operators`` - reusable DataFrame operators (latest per key, validity
  ranges, order pairing, sketches, graph ranking, ...)
* ``sources``   - raw-table layout and the streaming CSV ingest
* ``plans``     - typed loads, reporting tables, reports and the warehouse runs
* ``streaming`` - continuously maintained tables over the raw streams
"""

__version__ = "0.1.0"
