"""Staged changes with crash recovery, so an interrupted run can be completed."""

from collections.abc import Callable

from salesmill.sources.files import Folder, OwnedFolder

_READY_MARKER = "_READY"
_DONE_MARKER = "_DONE"


class StagedChange:
    """A change that is fully written to a staging directory under ``folder`` before it is applied.

    The change is committed once staging completes. ``apply`` takes the staging directory and must be idempotent:
    after an interruption it is retried until it succeeds. A run removes its own staging directory afterwards. Data
    staged by an interrupted run is left in place, but is never reapplied once the change is marked done.
    """

    def __init__(self, folder: Folder, apply: Callable[[Folder], None]):
        self.folder = folder
        self._apply = apply

    def make(self, write_staged: Callable[[Folder], None]) -> None:
        """Stage and apply the change. If an earlier run already committed it, finish that change instead."""
        if self.finish():
            return
        staging_dir = OwnedFolder(self.folder, "draft")
        write_staged(staging_dir)
        staging_dir.mark(_READY_MARKER)
        self.finish()
        staging_dir.remove()

    def finish(self) -> bool:
        """Apply the change if it is fully staged and still pending. Return whether it has been applied."""
        if is_applied(self.folder):
            return True
        for staging_dir in self.folder.subfolders("draft-"):
            if staging_dir.is_marked(_READY_MARKER):
                self._apply(staging_dir)
                self.folder.mark(_DONE_MARKER)
                return True
        return False


class TransientChanges:
    """Staged changes of one type that need no permanent record. Each uses a temporary directory under ``parent``."""

    def __init__(self, parent: Folder, apply: Callable[[Folder], None]):
        self.parent = parent
        self._apply = apply

    def make(self, write_staged: Callable[[Folder], None]) -> None:
        self.finish()
        change_dir = OwnedFolder(self.parent, "change")
        StagedChange(change_dir, self._apply).make(write_staged)
        change_dir.remove()

    def finish(self) -> None:
        """Apply any fully staged changes left by interrupted runs."""
        for change_dir in self.parent.subfolders():
            StagedChange(change_dir, self._apply).finish()


def is_applied(folder: Folder) -> bool:
    """Return whether the :class:`StagedChange` in ``folder`` has been applied."""
    return folder.is_marked(_DONE_MARKER)
