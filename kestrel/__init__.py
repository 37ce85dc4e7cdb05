"""kestrel: loyalty-retail and peer-review school analytics on Spark.

The package is organised by role:

* ``sources``   – loading the raw tables, CSV/TSV import and export.
* ``functions`` – column-level helpers (parsing, validation rules, exact rounding).
* ``operators`` – reusable relational building blocks (distributed rank, id
  assignment, event pairing, audits).
* ``plans``     – the business computations, one function per report or job,
  each taking DataFrames and returning a lazy DataFrame.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
* ``jobs``      – entry points that bind a table folder to a plan.
"""

__version__ = "0.1.0"
