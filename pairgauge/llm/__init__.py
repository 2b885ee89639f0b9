"""Operators that prepare a text corpus for language model training.

All operators follow the same conventions. A corpus has ``doc_id`` and ``text`` columns. An operator
adds its output columns to the input, overwriting columns with the same names and preserving all
others. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
