"""Operators that prepare large text corpora for training language models.

Every operator takes and returns DataFrames.  A document is a row with ``doc_id``
and ``text``; some operators also read ``source`` or ``lang``.  Words are runs of
characters other than the six ASCII white-space characters.

Code that runs in Python workers travels with the task, so executors need only
the installed third-party packages, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
