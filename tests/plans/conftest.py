"""Shared fixtures for plan tests. Each test takes a ``plan`` and checks its ``result`` on three archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import get_sample_archive


@pytest.fixture(scope="package")
def archives(awkward_archive, empty_archive):
    return {
        "sample": get_sample_archive("sf0.001"),
        "awkward": awkward_archive,
        "empty": empty_archive,
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive(request, archives):
    return archives[request.param]


@pytest.fixture(scope="package")
def running(request, spark, archives):
    """Run the selected plans concurrently, since on small tables each plan mostly waits for its own Spark jobs."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["plan"], archives[params["archive"]]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(lambda plan, archive: plan(spark, archive).toArrow(), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, plan, archive):
    return running[plan, archive].result()
