"""tabml: survey profiling, feature preparation and classifier comparison on Spark.

The package is organised by layer:

* ``tabml.sources``   -- reading tables and raw CSV export lines
* ``tabml.functions`` -- column expressions shared by the operators
* ``tabml.operators`` -- schema-independent DataFrame operators (profiling,
  cleaning, features, models, metrics, ROC)
* ``tabml.plans``     -- end-to-end jobs over the passenger survey tables
* ``tabml.streaming`` -- incremental versions of the profiling, metric and
  ingest jobs, built on Structured Streaming
"""

__version__ = "0.1.0"
