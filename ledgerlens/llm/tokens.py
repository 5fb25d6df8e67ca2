"""Encode whole texts with a public tokenizer file, word by word."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm.hashing import slices, spread, word_spans

#: Distinct words that a worker remembers before it starts afresh.
MAX_WORDS = 1_000_000
#: Text encoded at a time; words that repeat in it are looked up once.
BATCH_BYTES = 1 << 21


class WordEncoder:
    """Token ids of texts for a tokenizer that ignores case and drops white space.

    Such a tokenizer encodes each word on its own, so every distinct word is
    encoded once and a text is the concatenation of its words' ids.  New words are
    encoded in one call, with a special token of the vocabulary between them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark, self.mark_id = next((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.known: dict[int, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn(self, words: dict[int, str]) -> None:
        plain = {code: w for code, w in words.items() if self.mark not in w}
        self.known.update((code, self._ids(w).tobytes()) for code, w in words.items() if self.mark in w)
        codes, plain_words = list(plain), list(plain.values())
        for i in range(0, len(codes), 10_000):
            ids = self._ids(self.mark.join(plain_words[i : i + 10_000]))
            ends = np.flatnonzero(ids == self.mark_id) * self.dtype.itemsize
            packed, start = ids.tobytes(), 0
            for code, end in zip(codes[i : i + 10_000], [*ends.tolist(), len(packed)], strict=True):
                self.known[code] = packed[start:end]
                start = end + self.dtype.itemsize

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Per text its ids and ``end_id`` as packed integers of ``dtype``; a null text has the end only."""
        found: list[bytes] = []
        end = np.array([end_id], self.dtype)
        for _, _, data, at in slices(texts, BATCH_BYTES):
            code, start, stop, ends = word_spans(data, at)
            distinct, first, which = np.unique(code, return_index=True, return_inverse=True)
            if len(self.known) > MAX_WORDS:
                self.known = {}
            new = {c: data[start[i] : stop[i]].tobytes().decode() for c, i in zip(distinct.tolist(), first.tolist(), strict=True) if c not in self.known}
            self._learn(new)
            packed = [*map(self.known.__getitem__, distinct.tolist()), end.tobytes()]
            size = np.array([len(p) for p in packed]) // self.dtype.itemsize
            ids = np.frombuffer(b"".join(packed), self.dtype)
            # After its words each text has its end, which is the last of the packed entries.
            entry = np.insert(which, ends[1:], len(distinct))
            place = np.r_[0, np.cumsum(size[entry])]
            whole = ids[spread((np.cumsum(size) - size)[entry], size[entry])].tobytes()
            cuts = (place[ends + np.arange(len(ends))] * self.dtype.itemsize).tolist()
            found += [whole[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return found


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(definition)
