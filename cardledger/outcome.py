"""Job success logging and failure handling."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("cardledger")


class JobFailed(RuntimeError):
    """Raised when a job fails. The message includes the job name and the cause, which is also chained."""


@contextmanager
def reported(job: str) -> Iterator[None]:
    """Log the job's duration on success, or wrap its exception in `JobFailed`."""
    start_time = time.monotonic()
    try:
        yield
    except JobFailed:
        raise
    except Exception as exc:
        raise JobFailed(f"{job} failed: {exc}") from exc
    logger.info("%s succeeded in %.1f s", job, time.monotonic() - start_time)
