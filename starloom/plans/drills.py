"""Fault injection for testing job recovery."""

from collections.abc import Callable


class _InjectedFailure(Exception):
    """Raised inside a job to make it fail as it would on any other error."""


def run_with_injected_failure(failure_step: str, job: Callable[..., object]) -> bool:
    """Run ``job`` and fail it when it reports ``failure_step`` to its ``on_step`` callback.

    Returns whether the failure was triggered. A job that never reports the step runs to completion.
    """

    def inject_failure(current_step: str) -> None:
        if current_step == failure_step:
            raise _InjectedFailure(failure_step)

    try:
        job(on_step=inject_failure)
    except _InjectedFailure:
        return True
    return False
