"""Shipping this package's executor-side Python with the tasks that need it.

Modules whose functions run on executors (pandas UDFs and stateful stream functions)
call ``ship_by_value(__name__)``. Their functions are then serialised with their code
rather than by module name, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
