"""Byte-level BPE for texts of any length.

The pattern that splits text before merging tries white space at every length,
which exhausts the matcher's stack on a run of about a million characters. Long
runs are therefore encoded as pieces of their own, cut where the pattern would
cut them, so the ids are the same.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 1 << 16
_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG)


class ByteTokenizer:
    def __init__(self, ranks: bytes, special: str | None = None):
        """From a rank file's content; ``special`` in a text is one token, with the first free id."""
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.special = special
        self.token_bytes = sorted(merges, key=merges.__getitem__)
        self._texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=merges,
                                        special_tokens={} if special is None else {special: len(merges)})
        self._runs = tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _RUN.finditer(text) if len(text) >= _LONG else ():
            end = run.end()
            # The last character of a run belongs to what follows, unless the text is cut there anyway.
            if end < len(text) and not (self.special and text.startswith(self.special, end)):
                end -= 1
            parts += [self._split(text[at:run.start()]), self._runs.encode_to_numpy(text[run.start():end])]
            at = end
        rest = self._split(text[at:])
        return np.concatenate([*parts, rest]) if parts else rest

    def _split(self, text: str) -> np.ndarray:
        if self.special is None:
            return np.array(self._texts.encode_ordinary(text), np.uint32)  # doesn't look for special tokens
        return self._texts.encode_to_numpy(text, allowed_special="all", disallowed_special=())
