"""draftwise: Spark jobs that turn raw football prospect data into evaluated draft models.

The package is organised by role:

* ``sources``   -- reading the raw tables and writing stored tables (atomic replace,
  partitioned ingest, CSV and JDBC connectors).
* ``functions`` -- column expressions: name and key normalisation, height parsing,
  age bands and the position lookups.
* ``operators`` -- generic ``DataFrame -> DataFrame`` building blocks: roll-ups,
  pivots, imputation, tiers, splits, nearest neighbours, connected components,
  linkage, profiling, metrics and model wrappers.
* ``plans``     -- the jobs themselves, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the game-line feed.
"""

__version__ = "0.1.0"
