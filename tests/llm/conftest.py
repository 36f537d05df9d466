from types import FunctionType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail any job that pickles a package function or class by reference, as executors would have to import it."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def checked_reducer(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, type | FunctionType):
            assert not value.__module__.startswith(
                "footfall"
            ), f"Executors would have to import {value}"
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)
