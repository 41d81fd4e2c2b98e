"""Rating analytics and recommendations on Spark.

From tables of reviews, users and businesses the library validates and
ingests records, samples and splits ratings reproducibly, encodes string ids
as dense integer indices, trains and tunes alternating-least-squares factor
models, evaluates them (RMSE, mean average precision, precision at k) and
serves named top-k recommendations.  Every step is a function from
DataFrames to DataFrames; the caller owns the SparkSession.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside Spark tasks (the vectorised top-k, the batched
# normal-equation solves) is shipped to the executors by value, so they need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
