"""HTTP clients for hosted models that expose the widely used JSON embedding and completion APIs."""

import json
import os
import time
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError

import numpy as np

from lakeweir.retrieval.models import GenerationSettings


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint with its authentication and retry settings.

    The access token is read from the executor environment variable `token_variable`, keeping it out of query plans.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 120
    attempts: int = 5
    first_pause_seconds: float = 1
    open_url: Callable = urllib.request.urlopen

    def post(self, body: dict) -> dict:
        """POST a JSON body, retrying with exponential backoff on connection errors and HTTP 429 or 5xx."""
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            if self.token_variable not in os.environ:
                raise PermissionError(
                    f"{self.token_variable} is not set on this executor"
                )
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != HTTPStatus.TOO_MANY_REQUESTS
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> dict:
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            try:
                return json.load(response)
            except (HTTPException, ValueError) as error:
                raise ConnectionError(
                    f"The reply of {self.url} is cut short or no JSON"
                ) from error


@dataclass(frozen=True)
class HostedEmbedder:
    """Client for the embedding model `name` served at `endpoint`."""

    endpoint: Endpoint
    name: str
    texts_per_request: int = 64

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        vectors = []
        for start in range(0, len(texts), self.texts_per_request):
            response = self.endpoint.post(
                {
                    "model": self.name,
                    "input": texts[start : start + self.texts_per_request],
                }
            )
            vectors += [
                item["embedding"]
                for item in sorted(response["data"], key=lambda item: item["index"])
            ]
        return np.array(vectors, dtype=np.float32)


@dataclass(frozen=True)
class HostedLanguageModel:
    """Client for the language model `name` served at `endpoint`."""

    endpoint: Endpoint
    name: str

    def complete(self, prompt: str, settings: GenerationSettings) -> str:
        body = {
            "model": self.name,
            "prompt": prompt,
            "max_tokens": settings.max_tokens,
            "temperature": settings.temperature,
            "top_p": settings.top_p,
            "stop": list(settings.stop_sequences),
            "presence_penalty": settings.presence_penalty,
            "frequency_penalty": settings.frequency_penalty,
        }
        return self.endpoint.post(body)["choices"][0]["text"]
