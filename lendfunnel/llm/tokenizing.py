"""Encode Arrow arrays of text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from lendfunnel.llm.fragments import FragmentEncoder, is_split_point
from lendfunnel.llm.tasks import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)

_FRAGMENTS_PER_CALL = 128


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from tokenizer JSON. It never truncates, pads or adds special tokens."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark allocates one core per task.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_fragment_encoding(tokenizer):
        return partial(_encode_texts, tokenizer)
    # Disable post-processing and the cache: offsets are never read and words rarely repeat.
    tokenizer.post_processor = None
    tokenizer.model._resize_cache(0)
    widths = np.zeros(get_id_limit(tokenizer), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        widths[token_id] = len(token)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        widths[token_id] = len(token.content.encode())
    return FragmentEncoder(partial(_encode_fragments, tokenizer, widths))


def get_id_limit(tokenizer: Tokenizer) -> int:
    """Return the largest token id plus one."""
    return max(tokenizer.get_vocab().values()) + 1


def _supports_fragment_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens cover a text's bytes exactly and never depend on other fragments."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"[\s,.]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    token_lists = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.cast(pa.large_string()).to_pylist()
    ]
    ids = np.fromiter(chain.from_iterable(token_lists), np.int32)
    return to_list_array(
        ids, lengths_to_offsets(np.fromiter(map(len, token_lists), np.int64))
    )


def _encode_fragments(
    tokenizer: Tokenizer, widths: np.ndarray, fragments: pa.Array
) -> pa.ListArray:
    """Encode many fragments per tokenizer call, then split the ids using token byte widths."""
    data, offsets = get_bytes_and_offsets(fragments)
    is_call_boundary = ~is_split_point(data, offsets)
    is_call_boundary[::_FRAGMENTS_PER_CALL] = is_call_boundary[-1] = True
    ids = _encode_texts(
        tokenizer, to_binary_array(data, offsets[is_call_boundary])
    ).values.to_numpy()
    return to_list_array(ids, np.searchsorted(lengths_to_offsets(widths[ids]), offsets))
