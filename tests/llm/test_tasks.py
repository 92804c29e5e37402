"""Tests for caching state across tasks on a Python worker."""

from pyspark import cloudpickle

from cairnwatch.llm.tasks import cache_on_worker


def copy_for_task(function):
    """Pickle and unpickle a function to simulate each task receiving its own copy."""
    return cloudpickle.loads(cloudpickle.dumps(function))


def make_cached_recorder():
    seen = []

    def record(value):
        seen.append(value)
        return list(seen)

    return cache_on_worker(record)


def test_worker_cache_persists_across_tasks_until_evicted_by_another_job():
    job = make_cached_recorder()
    other_job = make_cached_recorder()
    assert copy_for_task(job)(1) == [1]
    assert copy_for_task(job)(2) == [1, 2]
    assert copy_for_task(other_job)(3) == [3]
    assert copy_for_task(job)(4) == [4]
