"""clickwise: content-recommendation analytics on Spark.

Turns a nested web-analytics click export and a content catalog into
interaction tables, user and item features, reproducible splits and
samples; scores recommendations with content similarity, matrix
factorization and learned click models; and compares them with ranking
metrics. Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
