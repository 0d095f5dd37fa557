"""Operators that prepare text, conversations and embeddings for training language models.

Their Python functions travel to the executors by value, so a cluster needs no copy of
this package beside the libraries it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
