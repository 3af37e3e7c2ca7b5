"""A client for language models served through a chat completions HTTP API."""

import json
import os
import urllib.request
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatEndpoint:
    """Callable client that sends one prompt to ``url`` and returns the response text.

    The API key is read on the calling executor from the environment variable named by ``key_variable``, so
    it never appears in a serialized task, query plan or event log.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0

    def __call__(self, prompt: str) -> str | None:
        body = json.dumps(
            {"model": self.model, "messages": [{"role": "user", "content": prompt}]}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable is not None:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
