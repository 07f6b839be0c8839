"""Encode full texts as token ids. The tokenizer file only needs to be readable on the driver."""

import re
from array import array
from collections.abc import Callable

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4

_REMEMBERED_WORDS = 1_000_000
_MARK_AFTER_LETTER = re.compile(rb"[,.;:!?#$%&*](?<=[a-z].)")
# Combining accents compose differently with capitals, and special tokens are sensitive to case and punctuation.
_NORMALIZATION_UNSAFE_MARKERS = (b"\xcc", b"\xcd", b"<|")
_PROBE_TEXT = b"It's a Test, of  CASE.\nAnd (marks)!? 12, x..."


def build_token_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[bytes], bytes]:
    """Build an executor-side function that encodes UTF-8 text as little-endian 32-bit ids, adding no special tokens.

    If the tokenizer ignores case and whitespace, a word's ids do not depend on its context. Each Python worker then
    caches the ids of up to a million words, which is several times faster. Other tokenizers encode each text in full.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))
    if _encode_by_word(tokenizer, {}, _PROBE_TEXT) == _encode(tokenizer, _PROBE_TEXT):
        return lambda text: _encode_by_word(*broadcast_state.value, text)
    return lambda text: _encode(broadcast_state.value[0], text)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return array(
        "I",
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids,
    ).tobytes()


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], text: bytes
) -> bytes:
    if not any(map(text.__contains__, _NORMALIZATION_UNSAFE_MARKERS)):
        text = _MARK_AFTER_LETTER.sub(rb" \g<0>", text.lower())
    if len(cache) > _REMEMBERED_WORDS:
        cache.clear()
    words = text.split()
    ids = list(map(cache.get, words))
    for index in [index for index, cached_ids in enumerate(ids) if cached_ids is None]:
        if (word := words[index]) not in cache:
            cache[word] = _encode(tokenizer, word)
        ids[index] = cache[word]
    return b"".join(ids)
