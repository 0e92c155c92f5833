"""Operators that prepare a text corpus for training language models.

All operators follow these rules; operator-specific cases are covered in their own docstrings.

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, including duplicates and rows with a null id.
* Other input columns pass through, unless overwritten by a result column of the same name.
* An empty input produces an empty result with the same output schema.
* Inputs are evaluated more than once, so they must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party packages, not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
