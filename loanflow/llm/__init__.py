"""Text corpus preprocessing for language-model training. Nothing else in loanflow depends on this.

Spark handles partitioning, shuffling and aggregation; tasks use numpy and Arrow on bounded batches.
This package is pickled by value, so executors need the third-party packages but not loanflow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
