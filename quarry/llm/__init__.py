"""Preparation of training text at corpus scale: deduplication, filtering, tokenizing, packing and archiving.

Every module holds one operator with its own general interface, and below it the job over the
``documents``, ``embeddings`` or ``pages`` table that applies the operator to every row.
"""

import sys

from pyspark import cloudpickle

# Task functions carry their helpers with them, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
