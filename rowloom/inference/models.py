"""Model interfaces used by jobs, and offline stub implementations.

A model is defined by a ``connect`` function. Each task calls it once, so clients, credentials and
weights are initialized on the executor and are never pickled. Under a quota, the function it
returns is called from multiple threads.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Literal

import numpy as np

Embed = Callable[[list[str]], Sequence[Sequence[float] | None]]
Chat = Callable[[str | None, list[dict[str, str]]], str | Mapping[str, Any]]


@dataclass(frozen=True)
class EmbeddingModel:
    """An embedding model. ``connect()`` returns a function giving a vector or None per text.

    ``precision`` is the SQL type of the components. A 'double' takes twice the space, but a
    'float' occasionally changes a score's sixth decimal place. ``width`` is the vector dimension.
    If it is unset, any dimension is accepted; use ``resolve_model_dimension`` to infer it.
    """

    connect: Callable[[], Embed]
    width: int | None = None
    precision: Literal["float", "double"] = "float"


@dataclass(frozen=True)
class ChatModel:
    """A chat model. ``connect()`` returns a function from engine name and messages to JSON."""

    connect: Callable[[], Chat]


class _TokenComponents(dict):
    """Maps a token to its vector index, caching a bounded number of short tokens."""

    # The cache is rebuilt by whichever thread fills it, and each thread's heap retains that memory.
    MAX_TOKENS = 40_000
    # In languages written without spaces, a token is a whole paragraph and rarely repeats.
    MAX_TOKEN_BYTES = 32

    def __init__(self, width: int):
        super().__init__()
        self._width = width

    def __missing__(self, token: bytes) -> int:
        digest = hashlib.md5(token, usedforsecurity=False).digest()
        index = int.from_bytes(digest[:4]) % self._width
        if len(token) <= self.MAX_TOKEN_BYTES:
            if len(self) >= self.MAX_TOKENS:
                self.clear()
            self[token] = index
        return index


class HashingEmbedder:
    """A feature hashing embedder (Weinberger et al., 2009). Captures word overlap, not meaning.

    The text is lowercased and split on ASCII whitespace. Each token increments the component
    selected by the first 32 bits of its MD5 hash, and the counts are L2-normalized.
    """

    def __init__(self, width: int, max_chars: int | None = None):
        self._width = width
        self._max_chars = max_chars
        self._components = _TokenComponents(width)

    def __call__(self, texts: list[str]) -> list[np.ndarray | None]:
        if None in texts:
            raise ValueError("the request holds a null text")
        if self._max_chars is not None and max(map(len, texts)) > self._max_chars:
            raise ValueError(
                f"the request holds a text of over {self._max_chars} characters"
            )
        return [self._embed(text) for text in texts]

    def _embed(self, text: str) -> np.ndarray | None:
        tokens = text.lower().encode().split()
        if not tokens:
            return None
        indices = np.fromiter(
            map(self._components.__getitem__, tokens), np.intp, len(tokens)
        )
        counts = np.bincount(indices, minlength=self._width)
        return counts / np.sqrt(counts @ counts)


def hashing_model(width: int = 768, max_chars: int | None = None) -> EmbeddingModel:
    """Create a stub embedder. With ``max_chars`` it rejects long texts, as hosted models do."""
    return EmbeddingModel(partial(HashingEmbedder, width, max_chars), width)


class EchoChat:
    """A stub chat model that replies with the message count and the last user message."""

    def __call__(self, engine: str | None, messages: list[dict[str, str]]) -> str:
        if messages[-1]["role"] != "user":
            raise ValueError("the last message is not the user's")
        reply = {
            "role": "assistant",
            "content": f"{len(messages)}: {messages[-1]['content']}",
        }
        choice = {"index": 0, "finish_reason": "stop", "message": reply}
        return json.dumps({"model": engine, "choices": [choice]}, ensure_ascii=False)


HASHING_MODEL = hashing_model()
# For searches whose scores must be accurate to the last reported decimal place.
PRECISE_MODEL = replace(HASHING_MODEL, precision="double")
# Like a hosted model, this one rejects the whole request if any text is too long.
LIMITED_MODEL = hashing_model(max_chars=8000)
ECHO_MODEL = ChatModel(EchoChat)
