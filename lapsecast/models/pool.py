"""Run model fits concurrently within the Spark driver's CPU and memory limits."""

from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A fit is idle between passes about a third of the time, so this many are needed to saturate eight cores.
MAX_CONCURRENT_JOBS = 12
# Fraction of the driver heap that running jobs may reserve in total.
HEAP_FRACTION = 0.5
# Each pass of a fit creates a few tiny broadcasts, and Spark allocates a full block for each. With the 4 MB default,
# this causes constant garbage collection on a small heap. An explicitly configured block size is not overridden.
BROADCAST_BLOCK_SIZE_CONF = ("spark.broadcast.blockSize", "256k")


@dataclass(frozen=True, eq=False)
class Job:
    """A unit of work whose ``call`` receives the results of the dependencies listed in ``needs``.

    ``cost`` is its estimated relative duration, and ``driver_bytes`` is the driver memory it uses while running.
    """

    call: Callable[..., Any]
    needs: Sequence["Job"] = ()
    cost: float = 0
    driver_bytes: int = 0


def run_jobs(
    spark: SparkSession,
    jobs: Sequence[Job],
    slots: int = MAX_CONCURRENT_JOBS,
    memory_limit: int | None = None,
) -> list:
    """Run jobs concurrently and return their results in input order. Shared dependencies run once.

    At most ``slots`` jobs run at a time, reserving at most ``memory_limit`` bytes unless a single job needs more.
    Ready jobs with dependencies have priority; otherwise the most expensive start first to avoid stragglers.
    On failure, running jobs finish, no new jobs start, and the error is raised.
    """
    spark._jsc.sc().conf().setIfMissing(*BROADCAST_BLOCK_SIZE_CONF)
    if memory_limit is None:
        memory_limit = int(HEAP_FRACTION * spark._jvm.Runtime.getRuntime().maxMemory())
    pending = sorted(
        _resolve_dependencies(jobs), key=lambda job: (not job.needs, -job.cost)
    )
    running: dict[Future, Job] = {}
    results: dict[Job, Any] = {}

    def can_start(job: Job) -> bool:
        reserved_bytes = sum(other.driver_bytes for other in running.values())
        fits_in_memory = (
            not job.driver_bytes
            or not reserved_bytes
            or reserved_bytes + job.driver_bytes <= memory_limit
        )
        return fits_in_memory and all(dep in results for dep in job.needs)

    with ThreadPoolExecutor(slots) as pool:
        while pending or running:
            while len(running) < slots and (
                job := next(filter(can_start, pending), None)
            ):
                pending.remove(job)
                call = inheritable_thread_target(spark)(job.call)
                running[
                    pool.submit(
                        copy_context().run, call, *(results[dep] for dep in job.needs)
                    )
                ] = job
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                results[running.pop(future)] = future.result()
    return [results[job] for job in jobs]


def _resolve_dependencies(jobs: Sequence[Job]) -> list[Job]:
    return list(
        dict.fromkeys(
            resolved
            for job in jobs
            for resolved in (*_resolve_dependencies(job.needs), job)
        )
    )
