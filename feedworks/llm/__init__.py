"""Prepare a text corpus for training language models: filter, deduplicate, pack and shard it.

Each operator is a module of functions over DataFrames and columns, and ``queries`` applies them to
stored tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
