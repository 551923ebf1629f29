"""Ship library code used inside Python UDFs to executors with the UDF itself.

Functions and classes of the named modules are pickled by value, so executors
need no installed copy of this package (the same effect as ``--py-files``).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
