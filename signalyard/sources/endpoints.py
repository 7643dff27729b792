"""Alert push endpoints and the mapping from HTTP responses to delivery outcomes.

This module runs on executors and imports only the standard library.
"""

from __future__ import annotations

from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen


class Endpoint(Protocol):
    def __call__(
        self, url: str, payload: str, timeout_seconds: float, message_id: int
    ) -> int:
        """POST the payload once and return the HTTP status code, or raise an exception."""


def http_endpoint(
    url: str, payload: str, timeout_seconds: float, message_id: int
) -> int:
    """POST the JSON payload to `url` and return the HTTP status code."""
    request = Request(url, payload.encode(), {"Content-Type": "application/json"})
    with urlopen(request, timeout=timeout_seconds) as response:
        return response.status


def accepting_endpoint(
    url: str, payload: str, timeout_seconds: float, message_id: int
) -> int:
    """Return 204 No Content without sending a request, for dry runs and replays."""
    return HTTPStatus.NO_CONTENT


def unreliable_endpoint(
    url: str, payload: str, timeout_seconds: float, message_id: int
) -> int:
    """Simulate an outage by failing three of every 20 message IDs: one 503, one timeout and one 304."""
    match message_id % 20:
        case 0:
            raise HTTPError(
                url, HTTPStatus.SERVICE_UNAVAILABLE, "Service Unavailable", None, None
            )
        case 1:
            raise TimeoutError(f"no reply within {timeout_seconds} s")
        case 2:
            return HTTPStatus.NOT_MODIFIED
        case _:
            return HTTPStatus.NO_CONTENT


@dataclass(frozen=True)
class PushTarget:
    """Destination for alerts, including the environment label to attach to them."""

    url: str = "http://localhost:3100/loki/api/v1/push"
    timeout_seconds: float = 2.0
    environment: str = "local"
    endpoint: Endpoint = http_endpoint

    def deliver(
        self, message_id: int, payload: str | None
    ) -> tuple[str, int | None, int, str | None]:
        """POST one payload without retrying and return (outcome, HTTP status, attempt count, error message)."""
        if payload is None:
            return "ERROR", None, 0, "not a JSON object"
        try:
            status = int(
                self.endpoint(self.url, payload, self.timeout_seconds, message_id)
            )
        except HTTPError as http_error:
            return "HTTP_ERROR", int(http_error.code), 1, str(http_error.reason)
        except Exception as error:
            return "ERROR", None, 1, repr(error)
        return ("OK" if status // 100 == 2 else "FAIL"), status, 1, None
