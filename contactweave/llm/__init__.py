"""Operators that turn crawled pages and documents into training data for language models.

A documents table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is treated
as empty, texts are never truncated, empty input produces empty output, and additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
