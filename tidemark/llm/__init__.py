"""Operators that prepare text corpora for language-model training.

Python helpers travel to executors inside the functions that use them, so a
cluster needs only the public packages they import (numpy, pandas, pyarrow,
xxhash, tokenizers).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
