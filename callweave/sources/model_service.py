"""A model backend for any HTTP service that implements the chat completions API."""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

from callweave.operators.inference import Backend

URL_SETTING = "spark.callweave.model.url"
API_KEY_ENV_VAR = "CALLWEAVE_MODEL_KEY"

# HTTP status codes that indicate an invalid request rather than a service failure.
_PROMPT_REJECTED_STATUSES = (400, 413, 422)


@dataclass(frozen=True)
class ChatService:
    """A backend factory for ``ModelClient``; ``url`` is the full endpoint URL.

    The API key, if required, is read from the executors' environment so that it never appears
    in a query plan or a log.
    """

    url: str
    parallel_requests: int = 8
    timeout_seconds: float = 120.0

    @classmethod
    def of_session(cls, spark: SparkSession) -> ChatService:
        """Create a service from the endpoint URL in the session configuration."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise RuntimeError(f"This job needs a language model: set {URL_SETTING}.")
        return cls(url)

    def __call__(self) -> Backend:
        # The client retries a failed batch by splitting it in half. Cache successful responses
        # until they are returned, so one bad prompt does not cause the rest to be billed twice.
        response_cache: dict[tuple[str, str], str] = {}

        def complete(model: str, prompts: list[str]) -> list[str]:
            def fetch(prompt: str) -> None:
                if (model, prompt) not in response_cache:
                    response_cache[model, prompt] = self._reply(model, prompt)

            with ThreadPoolExecutor(self.parallel_requests) as pool:
                futures = [pool.submit(fetch, prompt) for prompt in set(prompts)]
            for future in futures:
                future.result()
            responses = {
                prompt: response_cache.pop((model, prompt)) for prompt in set(prompts)
            }
            return [responses[prompt] for prompt in prompts]

        return complete

    def _reply(self, model: str, prompt: str) -> str:
        body = {
            "model": model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code in _PROMPT_REJECTED_STATUSES:
                raise ValueError(f"The service refused the prompt: {error}") from error
            raise
