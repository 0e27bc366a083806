"""Encode batches of texts as token ids."""

from collections.abc import Callable
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobweave.llm.kernels.arrays import counts_to_offsets, concat_ranges
from jobweave.llm.kernels.lexicon import PUNCTUATION, Encoded, CachingEncoder

ID_TYPE = np.dtype("<u4")

_WORDS_PER_LINE = 256


def make_id_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Encoded]:
    """Return an encoder that matches the tokenizer exactly, adds no special tokens and treats nulls as empty strings.

    Compatible byte-level tokenizers encode each distinct word only once, which is several times faster.
    """
    if not _supports_per_word_encoding(tokenizer):
        return lambda texts: _encode_texts(tokenizer, texts.fill_null("").to_pylist())
    # Disable the model's word cache: CachingEncoder makes it redundant, and it would outlive the tokenizer.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    return CachingEncoder(partial(_encode_parts, tokenizer, token_bytes), PUNCTUATION)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    """Encode texts sequentially on the calling thread.

    Batch encoding starts one thread per core, and each thread keeps a cache for every tokenizer it has used.
    Spark reuses Python workers, so those caches would accumulate across jobs.
    """
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_parts(
    tokenizer: Tokenizer, token_bytes: np.ndarray, parts: list[bytes]
) -> Encoded:
    """Encode text parts. Plain words tokenize independently, so join them into lines and split the ids by byte length."""
    texts = [part.decode() for part in parts]
    is_word = np.array([text[0] == " " and text[-1].isalpha() for text in texts], bool)
    words = list(compress(texts, is_word))
    lines = (
        "".join(words[start : start + _WORDS_PER_LINE])
        for start in range(0, len(words), _WORDS_PER_LINE)
    )
    ids, _ = _encode_texts(tokenizer, [*compress(texts, ~is_word), *lines])
    order = np.argsort(is_word, kind="stable")
    sizes = np.fromiter(map(len, parts), np.int64)
    offsets = np.searchsorted(
        counts_to_offsets(token_bytes[ids]), counts_to_offsets(sizes[order])
    )
    rank = np.argsort(order)
    counts = np.diff(offsets)[rank]
    return ids[concat_ranges(offsets[rank], counts)], counts


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the vocabulary covers every byte and no token can depend on text across a `CachingEncoder` split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(token.content.isascii() and not token.rstrip for token in added_tokens)
        and all(
            set(token.content).isdisjoint(f"{PUNCTUATION} \n") for token in added_tokens
        )
    )
