"""The HTTP client for the film service."""

from __future__ import annotations

import os
import time
from collections.abc import Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

# Query parameter names for the title and the API key.
TITLE_PARAMETER = "t"
KEY_PARAMETER = "apikey"

ServiceResponse = tuple[int | None, str | None]


@dataclass(frozen=True)
class FilmService:
    """Callable client that returns a request's status code and body; both are None if no response is received.

    The API key is read from the environment variable named by ``key_variable`` in the calling process,
    so it never appears in a query plan, a table or a landing file.
    """

    url: str
    key_variable: str = "FILM_SERVICE_KEY"
    timeout_seconds: float = 30

    def __post_init__(self) -> None:
        # Validate early: the error from opening an invalid URL would include the full URL and leak the API key.
        if not self.url.startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {self.url}")

    def __call__(self, parameters: Mapping[str, str]) -> ServiceResponse:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"set {self.key_variable} on the executors, for instance through spark.executorEnv"
            )
        try:
            return self._get(
                f"{self.url}?{urlencode({**parameters, KEY_PARAMETER: api_key})}"
            )
        except (OSError, HTTPException):
            return None, None

    def _get(self, url: str) -> ServiceResponse:
        deadline = time.monotonic() + self.timeout_seconds
        try:
            response = urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        # The socket timeout resets with every packet, so a slow response body needs an overall deadline.
        body = bytearray()
        with response:
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError("the body took too long")
                body += chunk
        return response.status, body.decode(errors="replace")
