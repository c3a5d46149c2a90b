"""Preparing a text corpus for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each of them to
the ``documents`` table. Python functions of this package travel to the tasks
by value, so executors need its libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
