"""HTTP client for hosted models that expose a chat completions API."""

import json
import os
import urllib.request
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError


@dataclass(frozen=True)
class ChatClient:
    """Sends a single prompt and returns the reply text. Raises on failure.

    Attributes:
        url: The chat completions endpoint.
        model_name: The primary model.
        fallback_model_name: A model with a separate quota, used when the primary returns HTTP 429.
        key_variable: The environment variable that holds the API key. It is read on the executors, so the
            key never appears in a query plan or log.
    """

    url: str
    model_name: str
    fallback_model_name: str | None = None
    key_variable: str = "MODEL_API_KEY"
    max_tokens: int = 200
    temperature: float = 0.2
    timeout_seconds: float = 60

    def __call__(self, prompt: str) -> str:
        try:
            return self._complete(self.model_name, prompt)
        except HTTPError as error:
            if (
                error.code != HTTPStatus.TOO_MANY_REQUESTS
                or self.fallback_model_name is None
            ):
                raise
        return self._complete(self.fallback_model_name, prompt)

    def _complete(self, model_name: str, prompt: str) -> str:
        body = {
            "model": model_name,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
        }
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header(
                "Authorization", f"Bearer {api_key.strip()}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
