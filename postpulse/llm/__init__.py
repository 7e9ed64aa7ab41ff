"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- Every row is a separate document, even if IDs repeat. Documents are ordered by ID, nulls last.
- Null text is treated as an empty string, and text is never truncated.
- Other columns pass through. An output column replaces any input column with the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared folder, so losing an executor reruns only its tasks.

Nothing else in postpulse imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
