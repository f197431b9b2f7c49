"""Run independent test cases concurrently, since jobs on small tables leave most cores idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor


def run_cases_in_parallel(
    run_case: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run the cases in a thread pool and return a completed future for each.

    A case's exception is re-raised in the test that calls ``result()`` on its future.
    """
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
