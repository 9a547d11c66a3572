"""shopledger: retail sales and product-catalog analytics on Apache Spark.

The package is organised in layers:

* ``sources``   -- reading the raw tables, CSV import/export, typed table writes
* ``functions`` -- column expressions: text-date parsing, exact money arithmetic,
  missing-value tokens
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, grouped
  summaries, rankings, dimensions, quality checks, sketches)
* ``plans``     -- the named reports, each a function of (spark, data_dir)
* ``streaming`` -- Structured Streaming ingestion and incremental maintenance

Everything runs as Spark DataFrame plans; no row passes through Python.
"""

__version__ = "0.1.0"
