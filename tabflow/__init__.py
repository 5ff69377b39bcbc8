"""tabflow: table profiling, feature preparation and model jobs on Spark.

Every operator takes and returns Spark DataFrames.  The heavy work (scans,
aggregates, encodings, model fits) runs on the cluster through built-in
expressions and ``pyspark.ml``; only model-sized values (vocabularies,
coefficients, centres, metrics) reach the Spark driver.
"""

__version__ = "0.1.0"
