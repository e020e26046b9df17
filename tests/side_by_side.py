"""Run slow parametrized test cases concurrently, since small Spark jobs leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_case` for each selected test that uses the calling fixture.

    Each call receives the test's `name` parameter. Yields the futures keyed by that name.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)
