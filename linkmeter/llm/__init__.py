"""Corpus preprocessing for language model training: scoring, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame and input column names. Unless documented otherwise, an operator returns
every input row, including duplicates, with result columns added. Result columns overwrite input
columns of the same name; all other columns pass through. Null text is treated as empty, invalid
UTF-8 bytes are decoded as U+FFFD, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
