"""Training data preparation for language models: cleaning, deduplication, mixing and tokenization.

Each operator is a module of DataFrame functions, and ``jobs`` applies them to a folder of tables.
Documents have an integer ``doc_id`` and a ``text`` column. When an operator adds columns to its
input, they overwrite any existing columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
