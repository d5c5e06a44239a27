"""Operators that prepare text for training language models.

They take DataFrames of documents (``doc_id``, ``text`` and, where stated, ``lang`` or ``source``).
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
