"""Ship Python code that runs on executors by value.

Functions and classes of a module registered here are serialised with their
code instead of by import path, so executors can run them without having this
package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the module's functions and classes by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
