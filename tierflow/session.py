"""Making the package's Python code available to executor processes."""

from __future__ import annotations

import sys
from types import ModuleType


def ship_by_value(*modules: ModuleType | str) -> None:
    """Pickle functions and classes of these packages by value, so executor
    Python workers run them without the package being installed there."""
    from pyspark import cloudpickle

    import tierflow

    for mod in (tierflow, *modules):
        if isinstance(mod, str):
            mod = sys.modules[mod]
        cloudpickle.register_pickle_by_value(mod)
