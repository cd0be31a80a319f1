"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder. Nothing outside this package imports it. Its
functions are shipped to Spark's workers by value, so workers need no
installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
