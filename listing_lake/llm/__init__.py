"""Operators that prepare documents, pages, conversations and vectors as training data for language models."""

import sys

from pyspark import cloudpickle

# Executors get this package's functions inside the pickled task, so it need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
