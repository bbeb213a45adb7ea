"""Operators that prepare text, web pages, dialogues and embeddings as training data for language models."""

import sys

from pyspark import cloudpickle

from fanpulse.functions import columns

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
# Classes are pickled with all their methods, so the column helpers they call must be pickled by value too.
cloudpickle.register_pickle_by_value(columns)
