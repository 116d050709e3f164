"""Ship Python helpers to executors together with the tasks that use them.

Modules holding pandas UDFs register themselves here so their functions are
pickled by value. Executors then need only pandas and pyarrow, not this
package on their path (it may be on the driver's path only).
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value when tasks are shipped."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
