"""Distributed classification experiments on labelled feature vectors.

The library turns raw feature lines, photos, stored linear models and run
result files into Spark DataFrames, trains and scores binary linear SVMs
(one-vs-one and one-vs-rest) with full-batch sub-gradient descent, and keeps
de-duplicated run reports. Every operator is a plain function from DataFrame to
DataFrame, so it composes with ``df.transform`` and leaves planning to Catalyst.

Subpackages
-----------
sources    readers and writers of the raw tables (feature lines, run files,
           model store, photos, run requests)
functions  column expressions shared by the operators (path parsing, vector
           arithmetic, number formatting)
operators  DataFrame operators (samples, SVM training and scoring, run
           de-duplication, photo preprocessing)
plans      whole jobs that chain operators and write their outputs
streaming  Structured Streaming versions of the ingest and report jobs
jobs       one ``(spark, root)`` entry point per named job over a table folder
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers are shipped with
# the task by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
