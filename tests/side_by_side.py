"""A pytest plugin that runs independent tests in a thread pool on a shared Spark session.

On small inputs a job spends most of its time in query planning, on a single core. A test is
independent if it uses only ``spark``, ``sources``, ``tmp_path`` and its own parameters,
and is not marked ``alone``. All other tests run first, sequentially.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

NUM_THREADS = 6
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(
        key=lambda test: (_is_independent(test), not test.get_closest_marker("lengthy"))
    )
    for test in filter(_is_independent, items):
        test.fixturenames.append("start_independent_tests")


@pytest.fixture(scope="session")
def start_independent_tests(
    request, spark, sources, tmp_path_factory
) -> Iterator[None]:
    pool = ThreadPoolExecutor(NUM_THREADS)
    for test in filter(_is_independent, request.session.items):
        available_args = {
            "spark": spark,
            "sources": sources,
            "tmp_path": tmp_path_factory.mktemp("test"),
        }
        available_args |= _get_test_params(test)
        kwargs = {
            name: available_args[name] for name in signature(test.function).parameters
        }
        test.stash[OUTCOME_KEY] = pool.submit(test.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


def _get_test_params(test: pytest.Function) -> dict[str, object]:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _is_independent(test: pytest.Function) -> bool:
    fixtures = set(signature(test.function).parameters) - set(_get_test_params(test))
    return not test.get_closest_marker("alone") and fixtures <= {
        "spark",
        "sources",
        "tmp_path",
    }
