"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents or pages; ``jobs``
applies the operators to stored tables.  The package's functions travel to
the executors with the tasks, so executors need no install of their own.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
