"""A polite HTTP client for use inside tasks."""

from __future__ import annotations

import socket
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from http.client import HTTPException, HTTPResponse
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from quarterlake.sources.storage import CHUNK_BYTES

OK = 200
UNAVAILABLE = 503
NO_ANSWER = 0
NOT_ATTEMPTED = -1
BLOCKED_STATUSES = frozenset({401, 403, 451})
TRANSIENT_STATUSES = frozenset({NO_ANSWER, 408, 429, 500, 502, UNAVAILABLE, 504})


class TransportError(Exception):
    """The connection failed or broke off. ``permanent`` if trying again cannot help."""

    def __init__(self, reason: str, permanent: bool = False):
        super().__init__(reason)
        self.permanent = permanent


@dataclass(frozen=True)
class Response:
    """A server's answer. Header names are in lower case; the body is read as it is consumed."""

    status: int
    headers: Mapping[str, str] = field(default_factory=dict)
    body: Iterable[bytes] = ()


Transport = Callable[[str, str, Mapping[str, str], float], Response]


@dataclass(frozen=True)
class Politeness:
    """How hard a source may be pressed.

    A host sees at most ``connections`` requests at a time and ``connections / pause_seconds`` per
    second. After ``cool_down_after`` refusals in a row a task leaves the host alone for ``cool_down_seconds``
    and then goes on. If a host demands a pause beyond ``max_wait_seconds``, the requests that fall into it
    are not sent and have the status ``NOT_ATTEMPTED``.
    """

    connections: int = 8
    pause_seconds: float = 0.1
    timeout_seconds: float = 30.0
    attempts: int = 4
    backoff_seconds: float = 0.5
    max_wait_seconds: float = 120.0
    cool_down_after: int = 5
    cool_down_seconds: float = 10.0


def urllib_transport(
    method: str, url: str, headers: Mapping[str, str], timeout: float
) -> Response:
    """Send one request over the network."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {url}")
        request = Request(
            quote(url, safe="%/:?=&#+,;@[]"), headers=dict(headers), method=method
        )
        answer = urlopen(request, timeout=timeout)
    except HTTPError as refusal:
        with refusal:
            return Response(
                refusal.code,
                {name.lower(): value for name, value in refusal.headers.items()},
            )
    except (OSError, HTTPException, ValueError) as error:
        hopeless = isinstance(error, ValueError) or isinstance(
            getattr(error, "reason", None), socket.gaierror
        )
        raise TransportError(str(error), permanent=hopeless) from error
    return Response(
        answer.status,
        {name.lower(): value for name, value in answer.headers.items()},
        _iter_chunks(answer),
    )


def _iter_chunks(answer: HTTPResponse) -> Iterator[bytes]:
    with answer:
        try:
            while chunk := answer.read(CHUNK_BYTES):
                yield chunk
        except (OSError, HTTPException) as error:
            raise TransportError(str(error)) from error


def _iter_verified_body(response: Response) -> Iterator[bytes]:
    """The body, failing at its end if it is shorter than announced."""
    received = 0
    for chunk in response.body:
        received += len(chunk)
        yield chunk
    announced = response.headers.get("content-length", "")
    if announced.isdecimal() and received < int(announced):
        raise TransportError(f"body cut off after {received} of {announced} bytes")


class Client:
    """Sends one task's requests with pauses, retries and a rest for hosts that keep refusing."""

    def __init__(
        self, headers: Mapping[str, str], politeness: Politeness, transport: Transport
    ):
        self._headers = headers
        self._politeness = politeness
        self._transport = transport
        self._refusals: Counter[str] = Counter()
        self._not_before: dict[str, float] = {}

    def request(
        self,
        method: str,
        url: str,
        consume: Callable[[Iterable[bytes]], Any] | None = None,
    ) -> tuple[Response, Any]:
        """The final answer and, if it is OK, what ``consume`` made of its body. Never raises for the source."""
        host = url.partition("://")[2].partition("/")[0]
        if self._time_to_wait(host) > self._politeness.max_wait_seconds:
            return Response(NOT_ATTEMPTED), None
        for attempt in range(self._politeness.attempts):
            time.sleep(self._time_to_wait(host))
            try:
                response = self._transport(
                    method, url, self._headers, self._politeness.timeout_seconds
                )
                result = (
                    consume(_iter_verified_body(response))
                    if consume and response.status == OK
                    else None
                )
            except TransportError as failure:
                response, result = Response(NO_ANSWER), None
                if failure.permanent:
                    return response, result
            transient = response.status in TRANSIENT_STATUSES
            wait = (
                self._wait_after(response, attempt)
                if transient
                else self._politeness.pause_seconds
            )
            self._not_before[host] = time.monotonic() + wait
            if not transient or wait > self._politeness.max_wait_seconds:
                break
        self._note_outcome(
            host, response.status in BLOCKED_STATUSES | TRANSIENT_STATUSES
        )
        return response, result

    def _time_to_wait(self, host: str) -> float:
        return max(0.0, self._not_before.get(host, 0.0) - time.monotonic())

    def _note_outcome(self, host: str, turned_down: bool) -> None:
        self._refusals[host] = self._refusals[host] + 1 if turned_down else 0
        if self._refusals[host] >= self._politeness.cool_down_after:
            rest = min(
                self._politeness.cool_down_seconds, self._politeness.max_wait_seconds
            )
            self._not_before[host] = max(
                self._not_before[host], time.monotonic() + rest
            )
            self._refusals[host] = 0

    def _wait_after(self, response: Response, attempt: int) -> float:
        """Seconds until the next attempt: exponential backoff, or longer if the server asks for it."""
        backoff = self._politeness.backoff_seconds * 2**attempt
        asked = response.headers.get("retry-after", "").strip()
        if asked.isdecimal():
            return max(backoff, int(asked))
        try:
            return max(backoff, parsedate_to_datetime(asked).timestamp() - time.time())
        except ValueError:
            return backoff
