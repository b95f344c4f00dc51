"""Operators that turn a raw text corpus into training data.

Documents are rows with ``doc_id`` and ``text``; some operators also read ``lang`` or ``source``.
Unless documented otherwise, an operator returns one row per input row, treats null text as an
empty string, and overwrites any input column with the same name as one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
