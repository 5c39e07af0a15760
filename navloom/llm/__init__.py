"""LLM training data preparation: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library imports this package. Each operator reads only the columns it names,
usually ``doc_id`` and ``text``, and ignores all others regardless of name. Null text is treated as
empty, text is never truncated, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
