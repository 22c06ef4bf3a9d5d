"""Operators that prepare text corpora for training language models.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Each input row produces one output row, so duplicates are kept and empty input stays empty.
- Other columns pass through, unless an output column of the same name overwrites them.

Task code is pickled by value with each job, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
