"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` (bigint) and ``text``. Operators that return their input rows
pass through all other columns, except those whose names collide with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
