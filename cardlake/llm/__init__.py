"""Operators that prepare text for language-model training.

The modules work on tables of documents (``doc_id``, ``text`` and any further
columns) and of conversations.  Functions that run inside Spark's Python
workers are sent by value, so executors need numpy and Arrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
