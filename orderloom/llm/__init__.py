"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators that add columns overwrite input columns
of the same name and pass the rest through. Operators that return a new table ignore extra input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
