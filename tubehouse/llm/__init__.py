"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables. Nothing outside this package imports it. Functions that run
inside tasks are pickled by value, so executors need only PySpark and the
public libraries a module names.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
