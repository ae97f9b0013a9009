"""Text corpus preprocessing for language model training.

*Documents* are rows with an integer `doc_id` and a string `text`. Unless an operator states otherwise:

- null text is treated as an empty string, and text is never truncated, regardless of length;
- each row is evaluated on its own text and gets its own result, even if its id is null or duplicated;
- other columns, regardless of name, are ignored by reports and passed through unchanged by filters;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
