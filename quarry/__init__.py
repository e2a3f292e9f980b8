"""quarry: trip, text and flight analytics as Spark DataFrame jobs.

The package is organised by role:

* ``quarry.sources``   -- readers with declared schemas and writers for results
* ``quarry.functions`` -- column expressions (number parsing, tokenizers, dates)
* ``quarry.operators`` -- DataFrame -> DataFrame building blocks
* ``quarry.plans``     -- whole jobs of the form ``job(spark, folder) -> DataFrame``
* ``quarry.streaming`` -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
