"""Operations for preparing text corpora for language-model training.

Functions of this package that run inside tasks are sent along with each job, so executors
need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
