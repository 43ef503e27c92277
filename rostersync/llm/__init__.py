"""Operators that turn a corpus of documents into training data for language models.

Operators take DataFrames, read only their required columns, and ignore all other columns regardless
of name. ``queries`` applies each operator to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
