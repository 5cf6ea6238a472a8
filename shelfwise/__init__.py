"""shelfwise: review-based recommendation analytics on Apache Spark.

Cleaning and k-core filtering of reviews, dataset profiling, a TF-IDF text
model, latent-factor scoring and similarity, blended ranking with a popular
fallback, offline evaluation and tuning, change-feed merging and streaming
monitors, all as DataFrame jobs.

Functions of this package that run inside Spark tasks (the block scorers) are
pickled by value, so executors need only PySpark, NumPy and pandas, not an
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
