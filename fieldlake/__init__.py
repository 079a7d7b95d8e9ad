"""fieldlake: Spark jobs that land operational farm and payroll data in a
date-partitioned JSON snapshot lake and compute work-order and payroll reports.

Sub-packages:

* ``sources``   -- reading source tables (Parquet folders, JDBC, stored HTTP responses)
* ``functions`` -- column expressions: status labels, completion percentage,
  partition labels, JSON envelopes, XML to JSON
* ``operators`` -- reusable DataFrame operators: hierarchy flattening,
  plan-against-actual, conditional sums, ordered string lists, optional filters
* ``plans``     -- the reports and analytics built from those operators
* ``lake``      -- snapshot writes, catalog registration and read-back
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
