"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and processes each
text in full. Spark handles partitioning and shuffles; within a task, texts are processed as NumPy arrays in 1 MB
batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
