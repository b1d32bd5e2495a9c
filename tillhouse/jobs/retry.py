"""Retry policy for pipeline steps. Retries are safe because a failed step commits no data."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from tillhouse.errors import TableNotFoundError, ValidationError

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step, and the delay between attempts."""

    retries: int = 2
    delay_seconds: float = 60

    def run(self, step: Callable[[], Result]) -> Result:
        """Run the step with retries. Validation and missing-table errors are not retried."""
        for _ in range(self.retries):
            try:
                return step()
            except (ValidationError, TableNotFoundError):
                raise
            except Exception as error:
                logger.warning(
                    "Trying again in %s seconds after: %s", self.delay_seconds, error
                )
                time.sleep(self.delay_seconds)
        return step()


DEFAULT_RETRY = RetryPolicy()
