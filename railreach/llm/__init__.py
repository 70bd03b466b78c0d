"""Operators that prepare a text corpus for training a language model.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated. Tasks process batches of about 1 MB.
  The classifiers and `lm_scoring` split longer texts into chunks of that size at word boundaries.
  Other operators process each text whole, which takes tens of times the text's size in memory.
- Each input row produces one output row. Null and duplicate ids are passed through, so duplicate
  rows produce duplicate results, and empty input produces empty output.
- Reports contain only `doc_id` and their own columns. Filters preserve the input columns unchanged.
  Extra input columns therefore cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
