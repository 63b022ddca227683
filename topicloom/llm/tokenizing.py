"""Broadcasts a tokenizer file from the ``tokenizers`` library to the executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from topicloom.llm.kernels.encoder import Encoder


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, read on the driver, and the end-of-document token id.

    With ``literal_specials``, special tokens that appear in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    literal_specials: bool = False

    @classmethod
    def named(cls, name: str, end_id: int, directory: str | None = None) -> Vocabulary:
        """Create a vocabulary from a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(directory or os.environ["TOKENIZER_DIR"], name), end_id)

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return an executor-side function that encodes texts into token ids and per-text offsets."""
        end_id = self.end_id
        literal_specials = self.literal_specials
        # Workers keep broadcast values across tasks, so storing the encoder there reuses it and its cache.
        broadcast = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text(encoding="utf-8")}
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    broadcast.value["definition"], literal_specials
                )
            return broadcast.value["encoder"].encode(texts, end_id)

        return encode
