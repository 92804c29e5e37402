"""Structured Streaming jobs.

A job is a function that returns a configured ``DataStreamWriter``. Pass the writer to
``runner.run_until_terminated`` to run indefinitely, or to ``runner.run_until_caught_up`` to process
the available data and stop. Both resume from the checkpoint.

Huts can be offline for days and late readings must not be dropped, so watermarks are opt-in.
Spark's streaming aggregations work without a watermark and are used where possible. Session
windows and outer joins require one, and arbitrary stateful processing sends all of a hut's readings
to a single task. Jobs that would need those features instead aggregate each micro-batch and upsert
the result into a table.
"""
