"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this subpackage does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
