"""dwkeeper: data-warehouse operations as Spark jobs.

The package loads source tables into daily snapshots, reconciles column
catalogs with a hand-kept data dictionary, monitors row counts and table
statistics, and analyses scheduler run history, job logs and lock captures.
Every job is a DataFrame plan: inputs are read with ``spark.read``, the work is
expressed with built-in ``pyspark.sql.functions`` and Spark decides how to
partition and shuffle it.

Layout:

* ``dwkeeper.sources``   -- table loading, JDBC, ORC snapshots, merges, text export
* ``dwkeeper.functions`` -- column expressions shared by the operators
* ``dwkeeper.operators`` -- DataFrame-to-DataFrame transforms, one per report
* ``dwkeeper.plans``     -- end-to-end jobs over a folder of tables
* ``dwkeeper.streaming`` -- Structured Streaming versions of the monitors
"""

__version__ = "0.1.0"
