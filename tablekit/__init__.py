"""tablekit: batch analytics and machine learning on Spark DataFrames.

Subpackages:

* ``sources``   -- file formats: text, CSV (any charset), JSON Lines, Parquet,
  SequenceFile, and parsers for raw delimited lines.
* ``operators`` -- relational building blocks: cleaning, joins, keyed
  aggregates, set algebra and table layout.
* ``functions`` -- SQL-callable functions and aggregates.
* ``learn``     -- feature stages, model training, evaluation and pipelines.
* ``streaming`` -- incremental totals over folders of arriving files.
* ``plans``     -- ready-made jobs over the name, passenger, animal, commit,
  salary and reading tables, each a function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
