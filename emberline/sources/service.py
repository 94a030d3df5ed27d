"""The client of a scoring service that answers a JSON array of records with another."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd

from emberline.errors import ScorerError

Transport = Callable[[bytes], bytes]

# What every record of an answer must hold.
_RESPONSE_FIELDS = {"user_id": str, "credit_score": int, "grade": str}
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class HttpTransport:
    """Posts a body to `url`, and gives up when the service is silent for `timeout` seconds."""

    url: str
    timeout: float = 30.0

    def __call__(self, body: bytes) -> bytes:
        request = Request(
            self.url, body, {"Content-Type": "application/json"}, method="POST"
        )
        with urlopen(request, timeout=self.timeout) as response:
            return response.read()


@dataclass(frozen=True)
class ScoringClient:
    """Scores a batch with one request. Runs inside tasks, one request at a time per task.

    Timeouts, broken connections and server errors are retried after a pause that doubles each
    time. A refused request or a faulty answer would only fail again, so it fails at once.
    """

    transport: Transport
    retries: int = 1
    pause: float = 1.0

    def __call__(self, requests: pd.DataFrame) -> pd.DataFrame:
        answer = self._send(
            requests.to_json(orient="records", force_ascii=False).encode()
        )
        try:
            records = json.loads(answer)
        except ValueError as error:
            raise ScorerError("the service's answer is not JSON") from error
        if not isinstance(records, list) or not all(map(_is_complete, records)):
            raise ScorerError(
                f"the service's answer is no array of {list(_RESPONSE_FIELDS)}"
            )
        return pd.DataFrame(records, columns=list(_RESPONSE_FIELDS))

    def _send(self, body: bytes) -> bytes:
        for attempt in range(self.retries + 1):
            try:
                return self.transport(body)
            except (OSError, HTTPException) as error:
                if attempt == self.retries or not _is_retryable(error):
                    raise ScorerError(f"the scoring service failed: {error}") from error
                sleep(self.pause * 2**attempt)
        raise ValueError("retries must not be negative")


def _is_complete(record: object) -> bool:
    return isinstance(record, dict) and all(
        type(record.get(name)) is kind for name, kind in _RESPONSE_FIELDS.items()
    )


def _is_retryable(error: Exception) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        or error.code in _RETRYABLE_STATUSES
    )
