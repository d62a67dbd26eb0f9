"""Fault injection: crash a job at a chosen step to simulate a node failure."""

from contextlib import contextmanager
from itertools import count
from unittest import mock


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at(owner, step: str, call: int = 1, after: bool = False):
    """Patch a function to raise :class:`SimulatedCrash` on call number ``call``, running it first if ``after`` is set."""
    original = getattr(owner, step)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(f"stopped at {step}")

    with mock.patch.object(owner, step, inject_crash):
        yield
