"""Running the cases of a parametrised test side by side; tiny jobs leave most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 6


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, parameter: str, run: Callable
) -> Iterator[dict[object, Future]]:
    """Start ``run`` for each selected value of a parameter of the requesting class's tests."""
    selected = (item for item in request.session.items if item.cls is request.cls)
    values = dict.fromkeys(item.callspec.params[parameter] for item in selected)
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {value: pool.submit(run, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)
