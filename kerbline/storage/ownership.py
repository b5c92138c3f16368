"""Bind a streaming job's output directories to the checkpoint that assigns its batch ids.

These outputs skip batch ids that are already committed. Ids restart under a different checkpoint,
so new batches would be silently dropped. The first job to write adds an ownership marker to the
directory, and any other job fails.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from kerbline.files import Folder

_MARKS, _JOB = "_owner", "job"

_current_job_id: ContextVar[int | None] = ContextVar("writing_job", default=None)


class TargetOwnershipError(RuntimeError):
    """Raised when a job targets a directory that was written under a different checkpoint."""


@contextmanager
def writing_for(checkpoint: Folder) -> Iterator[None]:
    """Use this checkpoint's job id for :func:`claim_ownership` calls within the context."""
    token = _current_job_id.set(_owner(checkpoint, uuid.uuid4().int))
    try:
        yield
    finally:
        _current_job_id.reset(token)


def claim_ownership(target: Folder) -> None:
    """Claim a directory for the current job; raise if another job owns it. No-op outside a job."""
    job_id = _current_job_id.get()
    if job_id is not None and _owner(target, job_id) != job_id:
        raise TargetOwnershipError(
            f"{target.path} was written under another checkpoint; "
            "resume with that checkpoint, or take a new folder."
        )


def _owner(folder: Folder, default_job_id: int) -> int:
    marker_dir = folder / _MARKS
    if owner_ids := marker_dir.numbered(_JOB):
        return owner_ids[0]
    (marker_dir / f"{_JOB}={default_job_id}").make()
    return default_job_id
