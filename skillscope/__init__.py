"""skillscope: skill-demand analytics over job postings, on Spark.

Every operator is a lazy DataFrame -> DataFrame function built from Spark
built-ins. Jobs in ``skillscope.plans`` and ``skillscope.streaming`` add the
steps that read, validate and write tables.
"""

__version__ = "0.1.0"
