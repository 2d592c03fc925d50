"""The marker for an in-progress run, and a guard for jobs that must wait until it finishes.

A restarted run revalidates its staged rows. If those rows or the asset or date dimensions changed after it logged
its rejects, a row could end up neither loaded nor logged. Running another load would write the run's rows twice.
"""

from gaugebook.sources.warehouse import Warehouse

# Key of the progress entry for the in-progress run.
OPEN_RUN_KEY = "open_run"


class UnfinishedRunError(RuntimeError):
    """Raised when a job cannot start because an earlier run has not finished."""

    def __init__(self, run_id: str | None):
        super().__init__(f"Finish the interrupted run first; its id is {run_id!r}.")


def require_no_open_run(warehouse: Warehouse) -> None:
    """Raise `UnfinishedRunError` if a run has started but not finished."""
    if run := warehouse.progress(OPEN_RUN_KEY):
        raise UnfinishedRunError(run["id"])
