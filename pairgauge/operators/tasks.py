"""Python helpers that run inside Spark tasks."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def sent_with_the_task(function: Function) -> Function:
    """Register the function's module for pickling by value, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
