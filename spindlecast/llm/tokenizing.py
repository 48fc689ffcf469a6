"""Batch tokenization with a ``tokenizers`` vocabulary, encoding each distinct word once.

Texts are split before whitespace into *segments*, at boundaries that no token can span. Each task
then processes every distinct segment once and caches the result.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from spindlecast.llm import spans

MAX_CACHE_BYTES = 32 * 2**20

_FRESH_BYTES = 2**13

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's one of  the \t tests,\n\nwith 12 'wide'   spaces: É ́x.\nEnd \n"

# Segments with trivial byte-level pre-tokenization: a newline, a word, trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏА-я"
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"(\n?)( ?[{_LETTERS}]+)([{_MARKS}]*)")

# Byte-level vocabularies map non-printable bytes, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> Tokenizer:
    """Load a BPE tokenizer with truncation and padding disabled.

    Raises ``ValueError`` if its output is nondeterministic or depends on adjacent words.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(tokenizer_json)["model"]
    if model.get("type") != "BPE" or model.get("dropout"):
        raise ValueError(f"{path} is not a BPE tokenizer without dropout")
    crosses_whitespace = any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    segmented_ids = encode_each(
        tokenizer, split_segments(pa.array([_PROBE_TEXT]))[0].to_pylist()
    )
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if crosses_whitespace or segmented_ids.flatten().to_pylist() != expected_ids:
        raise ValueError(f"the tokens of {path} reach across blanks")
    return tokenizer


def encode_each(tokenizer: Tokenizer, strings: list[str]) -> pa.Array:
    """Return the token ids of each string, using a single tokenizer call."""
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(strings))
    return pa.ListArray.from_arrays(
        spans.sizes_to_offsets(sizes), pa.array(encoding.ids, pa.uint32())
    )


def make_segment_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.Array]:
    """Return the fastest encoder equivalent to :func:`encode_each` for this tokenizer.

    The library spends most of its time tracking offsets. With a plain byte-level tokenizer,
    ordinary words can skip that step and be passed directly to the BPE model.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    supports_fast_path = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            re.fullmatch(f"[{_LETTERS}{_MARKS}]+", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return partial(_apply_bpe_merges if supports_fast_path else encode_each, tokenizer)


def _apply_bpe_merges(tokenizer: Tokenizer, strings: list[str]) -> pa.Array:
    tokenize = tokenizer.model.tokenize
    ids = []
    offsets = [0]
    for text in strings:
        if word_match := _PLAIN_WORD.fullmatch(text):
            for pre_token in filter(None, word_match.groups()):
                byte_level_text, _ = codecs.charmap_decode(
                    pre_token.encode(), None, _BYTE_TO_UNICODE
                )
                ids += [token.id for token in tokenize(byte_level_text)]
        else:
            ids += tokenizer.encode(text, add_special_tokens=False).ids
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying, returning the segments and the per-text offsets into them.

    A boundary is placed before whitespace that follows a visible ASCII character, or before a
    space that is followed by non-whitespace.
    """
    data, offsets = spans.flatten_bytes(texts)
    whitespace_idx = np.flatnonzero(spans.is_whitespace(data[1:-1])) + 1
    prev_byte = data[whitespace_idx - 1]
    next_byte = data[whitespace_idx + 1]
    ends_word = (prev_byte > 32) & (prev_byte < 127)
    starts_word = (
        (data[whitespace_idx] == 32)
        & (next_byte > 32)
        & ~np.isin(next_byte, _UNICODE_SPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_idx[ends_word | starts_word]] = True
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return spans.split_to_binary(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )


class SegmentCache:
    """Memoize a function of text segments, caching up to ``MAX_CACHE_BYTES`` with no eviction."""

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]):
        self._work = compute_fn
        self._known = pa.array([], pa.string())
        self._results = compute_fn([])

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for all segments of the texts and the per-text offsets into them."""
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        cache_idx = pc.index_in(dict_encoded.dictionary, self._known)
        misses = dict_encoded.dictionary.filter(cache_idx.is_null())
        bounds = spans.compute_batch_bounds(
            np.diff(spans.flatten_bytes(misses)[1]), _FRESH_BYTES
        )
        computed = (
            self._work(misses[low:high].to_pylist())
            for low, high in zip(bounds, bounds[1:])
        )
        results = pa.concat_arrays([self._results, *computed])

        result_idx = cache_idx.fill_null(-1).to_numpy().copy()
        result_idx[result_idx < 0] = np.arange(len(self._known), len(results))
        if self._known.nbytes + misses.nbytes + results.nbytes <= MAX_CACHE_BYTES:
            self._known, self._results = (
                pa.concat_arrays([self._known, misses]),
                results,
            )
        return results.take(result_idx[dict_encoded.indices.to_numpy()]), offsets
