"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with ``doc_id`` and ``text``. They all follow these
conventions, in addition to those in their own docstrings:

- Null texts are treated as empty, and texts are never truncated on read.
- ``doc_id`` may be null or duplicated; no row is dropped or merged because of its id.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. Reports drop them; filters and
  text transforms pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
