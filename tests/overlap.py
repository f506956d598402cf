"""Run slow tests in background threads while the remaining tests run sequentially.

Iterative algorithms on tiny inputs spend their time waiting on a series of small Spark jobs and leave the cores
idle. A test marked ``overlapped`` is submitted at session start and awaited only when pytest reaches it, at the end.
It may use parameters, ``tmp_path`` and the session-scoped fixtures in ``conftest``, and must not patch anything.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

WORKERS = 6


def is_overlapped(item) -> bool:
    return item.get_closest_marker("overlapped") is not None


def start_concurrent_tests(request: pytest.FixtureRequest) -> ThreadPoolExecutor:
    """Submit all selected ``overlapped`` tests to a thread pool and replace each test body with a wait on its future."""

    def resolve_argument(item, name):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp("overlapped")
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(WORKERS)
    # Parametrized tests tend to be numerous and short, so submit them last to fill idle workers.
    for item in sorted(
        filter(is_overlapped, request.session.items),
        key=lambda item: hasattr(item, "callspec"),
    ):
        arguments = {
            name: resolve_argument(item, name)
            for name in inspect.signature(item.obj).parameters
        }
        item.obj = lambda future=pool.submit(
            item.obj, **arguments
        ), **_: future.result()
    return pool
