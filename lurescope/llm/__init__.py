"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` (or ``vec_id`` and ``embedding``). IDs may be
null or duplicated, null text is treated as empty, and other columns are ignored regardless of name.
Each returns one row per input row unless documented otherwise, and no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
