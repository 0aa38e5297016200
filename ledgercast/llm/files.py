"""Tokenizer files on the executors."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

_built: dict[tuple[str, str], object] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def on_executors(spark: SparkSession, path: str, build: Callable[[bytes], object]) -> Callable[[], object]:
    """A function that gives tasks ``build(file content)``, built once in each Python worker.

    The file (a few MB at most) is read on the driver and broadcast, so that
    executors need no copy of their own.
    """
    with open(path, "rb") as file:
        content = file.read()
    key = (build.__qualname__, hashlib.sha256(content).hexdigest())
    sent = spark.sparkContext.broadcast(content)

    def get() -> object:
        if key not in _built:
            _built[key] = build(sent.value)
        return _built[key]

    return get
