"""Training data preparation for language models: extraction, filtering, deduplication and mixing.

Documents are DataFrames with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
Other columns may have any name: an operator either drops them or passes them through. A
pass-through column is overwritten if it has the same name as one of the operator's output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
