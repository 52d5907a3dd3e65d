"""sparkwise: DataFrame-in, DataFrame-out analytics on Spark.

The package is organised by what the code is:

- ``sources``    readers and writers for tables and file formats
- ``functions``  column expressions and small numeric helpers
- ``operators``  reusable DataFrame operators (profiling, statistics, text, ML, ...)
- ``plans``      end-to-end jobs that read named tables from a folder and run operators
- ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
