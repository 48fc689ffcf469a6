"""Exact token counts with a fast path for single-token words.

Before any text is read, BPE merges are applied to every vocabulary entry to check that it encodes
as a single token. Vocabulary membership is not enough, since the merges may split it differently.
On the executors, verified pre-tokens count as one token and only the rest go through the merges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spindlecast.llm import spans
from spindlecast.llm.tokenizing import SegmentCache, read_tokenizer
from spindlecast.llm.workers import Batches, map_batches, select_texts


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, using a ``tokenizers`` BPE file.

    Special tokens are not added, but one that appears literally in a text counts as that token.
    Null and empty texts have no tokens. Invalid UTF-8 bytes are decoded as replacement characters.

    Long texts are never truncated. Each input row yields one output row, including duplicates and
    rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    counter = FastTokenCounter(read_tokenizer(tokenizer_path))
    # The broadcast size is bounded by the size of the vocabulary file.
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        cache = SegmentCache(broadcast_counter.value.count_each)
        for batch in batches:
            counts, offsets = cache.look_up(batch["text"])
            totals = spans.sum_segments(counts.to_numpy(), offsets)
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(totals))

    texts = select_texts(docs).withColumns(
        {
            "n_bytes": F.octet_length("text").cast("long"),
            "text": F.make_valid_utf8("text"),
        }
    )
    return map_batches(
        texts, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens, in the model's alphabet, that encode as a single token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {
        entry.removesuffix(suffix) for entry in vocab if entry.endswith(suffix)
    }
    return frozenset(text for text in candidates if len(model.tokenize(text)) == 1)


class FastTokenCounter:
    """Token counter that skips BPE merges for known single-token words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._whole = find_single_token_words(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = {*added_tokens, *map(self._normaliser(), added_tokens)}

    def count_each(self, strings: list[str]) -> pa.Array:
        """Count the tokens in each string."""
        single_token_words = self._whole
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalized = list(map(self._normaliser(), strings))
        counts = np.zeros(len(strings), np.int64)
        for index, text in enumerate(normalized):
            count = 0
            for pre_token, _ in pre_tokenize(text):
                count += (
                    1 if pre_token in single_token_words else len(tokenize(pre_token))
                )
            counts[index] = count
        # Added tokens are matched before pre-tokenization, so strings with one need a full encode.
        if self._holds_added("".join(strings + normalized)):
            for index, text in enumerate(strings):
                if self._holds_added(text + normalized[index]):
                    counts[index] = len(
                        self._tokenizer.encode(text, add_special_tokens=False)
                    )
        return pa.array(counts)

    def _normaliser(self):
        normalizer = self._tokenizer.normalizer
        return str if normalizer is None else normalizer.normalize_str

    def _holds_added(self, text: str) -> bool:
        return any(token in text for token in self._added)
