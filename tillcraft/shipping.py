"""Make Python task code importable on executors.

Functions run by ``mapInPandas`` / ``applyInPandas`` are pickled on the
driver. Registering their module for by-value pickling sends the code with
the task, so executors need only numpy and pandas, not this package.
"""

from __future__ import annotations

import sys


def ship_module_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value when sent to executors."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    module = sys.modules.get(module_name)
    if module is not None:
        try:
            cloudpickle.register_pickle_by_value(module)
        except (ValueError, AttributeError):
            pass
