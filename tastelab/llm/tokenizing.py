"""Count tokens using a pretrained tokenizer's vocabulary file."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from typing import Self

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastelab.llm.tables import use_small_batches
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer texts are pre-tokenized in Python because tiktoken's own splitting overflows on very long whitespace runs.
_LONG_TEXT_CHARS = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file (``.tiktoken`` ranks, ``.json`` or ``.model``), read once and broadcast to the executors."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Self:
        """Load the file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        if path.suffix not in _COUNTER_FACTORIES:
            raise ValueError(f"{file_name} is none of {', '.join(_COUNTER_FACTORIES)}.")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file stem plus a content hash, so that counts from a modified file are tracked separately."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def count_tokens(self, spark: SparkSession, text_col: Column | str) -> Column:
        """Return the untruncated token count, or 0 for null. Special token strings are encoded as ordinary text."""
        use_small_batches(spark)
        vocab_broadcast = spark.sparkContext.broadcast(self.content)
        make_counter = _COUNTER_FACTORIES[Path(self.file_name).suffix]

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = None
            for texts in batches:
                counter = counter or make_counter(vocab_broadcast.value)
                yield pa.array(
                    [counter(text.as_py() or "") for text in texts], pa.int64()
                )

        return count_tokens(F.make_valid_utf8(text_col))


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(text: str) -> int:
        if len(text) <= _LONG_TEXT_CHARS:
            return len(
                get_encoding(SPLIT_PATTERN).encode_to_numpy(text, disallowed_special=())
            )
        no_split_encoding = get_encoding(r"[\s\S]+")
        return sum(
            len(no_split_encoding.encode_ordinary(match[0]))
            for match in regex.finditer(SPLIT_PATTERN, text)
        )

    return count


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}
