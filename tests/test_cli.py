"""The command line runs a batch job into a new folder."""

from __future__ import annotations

import os
from skytrace.jobs import JOBS


def test_every_job_is_callable():
    assert all(callable(f) for f in JOBS.values())
