"""Retry an operation with exponential backoff, recording the last error if all attempts fail."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from py4j.protocol import Py4JJavaError

log = logging.getLogger(__name__)

Result = TypeVar("Result")

DEFAULT_RETRIES = 1

_MAX_ERROR_LENGTH = 500


@dataclass(frozen=True)
class RetryOutcome(Generic[Result]):
    """An operation's attempt count and either its ``result`` or its last ``failure``."""

    attempts: int
    result: Result | None = None
    failure: Exception | None = None


def run_with_retries(
    name: str,
    operation: Callable[[], Result],
    retries: int = DEFAULT_RETRIES,
    initial_delay: float = 0.0,
) -> RetryOutcome[Result]:
    """Run ``operation``, which must be idempotent, retrying up to ``retries`` times on failure.

    The delay starts at ``initial_delay`` seconds and doubles with each retry. Spark already retries
    individual tasks; this handles job-level failures. Interrupts are re-raised.
    """
    if retries < 0:
        raise ValueError(f"retries must not be negative, but is {retries}")
    attempts = 0
    while True:
        attempts += 1
        try:
            return RetryOutcome(attempts, operation())
        except InterruptedError:
            raise
        except Exception as error:
            log.warning(
                "%s failed on attempt %d: %s", name, attempts, format_error(error)
            )
            if attempts > retries:
                return RetryOutcome(attempts, failure=error)
        time.sleep(initial_delay * 2 ** (attempts - 1))


def format_error(error: Exception) -> str:
    """Return the exception type and first message line, using the root cause for JVM errors."""
    message = f"{type(error).__name__}: {str(error).strip()}"
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        message = cause.toString()
        cause = cause.getCause()
    return message.splitlines()[0][:_MAX_ERROR_LENGTH]
