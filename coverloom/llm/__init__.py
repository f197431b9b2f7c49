"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other
columns. ID and text form a composite key, so null and duplicate IDs are handled safely.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
