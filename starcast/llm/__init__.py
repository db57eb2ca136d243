"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its functions are pickled by value,
so executors need numpy, pyarrow, regex, tiktoken and xxhash, but not Starcast itself.

Unless documented otherwise, operators preserve all input rows and columns. An output column
overwrites any input column of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
