"""Preparation of text corpora for training language models.

Functions that run inside tasks travel there with the job, so executors need
the libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
