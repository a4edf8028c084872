"""Measuring the working memory of the code that runs in tasks."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa

# A pool must outlive every buffer that came from it.
_POOLS = []


def measure_peak_memory(work: Callable[[], object]) -> int:
    """The most memory that `work` takes from Python and numpy, plus the most that it takes from Arrow."""
    usual = pa.default_memory_pool()
    _POOLS.append(counted := pa.proxy_memory_pool(usual))
    pa.set_memory_pool(counted)
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] + counted.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(usual)
