"""The ``job`` decorator shared by the runnable jobs."""

from __future__ import annotations

import functools

from hirelake.session import prepare


def job(fn):
    """Mark a function of (spark, data_dir, ...) as a job: the session gets the
    settings the jobs rely on before the plan is built."""
    @functools.wraps(fn)
    def run(spark, data_dir, *args, **kwargs):
        return fn(prepare(spark), data_dir, *args, **kwargs)
    return run
