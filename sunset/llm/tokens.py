"""Token ids of whole texts, with each distinct piece of text encoded once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sunset.llm import words

#: Places in a worker's table of encoded pieces, and the ids that a place holds at most.
PLACES, WIDTH = 1 << 20, 6

#: Texts with these are encoded whole: white space beyond ASCII, and marks that may be special tokens.
_UNUSUAL = re.compile("[\x1c-\x1f\x85\xa0  -     　]|<\\|")

#: Bytes that any of those begins with.
_SUSPECT = np.zeros(256, dtype=bool)
_SUSPECT[[28, 29, 30, 31, 60, 0xC2, 0xE1, 0xE2, 0xE3]] = True

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE_VALUE = words.mix(np.arange(301, 557, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in a row."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Encoder:
    """Ids by a byte-level tokenizer that never joins a word to the white space after it.

    A text is cut where such a tokenizer always cuts: before a word with the one
    space in front of it, and around other white space.  Each distinct piece is
    encoded once and kept in a table of fixed size, so a long text costs a few
    numpy passes.  The result equals that of encoding the text as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)  # such vocabularies write one character for each byte
        self.keys = np.zeros(PLACES, dtype=np.uint64)
        self.lengths = np.zeros(PLACES, dtype=np.int64)
        self.ids = np.zeros((PLACES, WIDTH), dtype=np.uint32)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces in a row, and how many each has.

        Words with a space in front are encoded many at a time, as one text, and told apart by their bytes.
        """
        cut = [raw[a:b] for a, b in zip(starts, ends, strict=True)]
        joined = [b"".join(cut[i : i + 512]).decode() for i in range(0, len(cut), 512)]
        ids = np.fromiter((i for x in self._whole(joined) for i in x), np.uint32)
        reach = np.cumsum(self.token_bytes[ids])
        after = np.searchsorted(reach, np.cumsum(ends - starts)) + 1
        if len(cut) and (len(ids) < after[-1] or not np.array_equal(reach[after - 1], np.cumsum(ends - starts))):
            raise ValueError("the tokenizer is not a byte-level one that keeps words apart")
        return ids, np.diff(after, prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts in a row, and where each text's ids start and the last ones end."""
        data, offsets = words.utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = _SPACE[data]
        new_text = np.zeros(len(data) + 1, dtype=bool)
        new_text[offsets] = True
        space_before = np.concatenate(([False], space[:-1])) & ~new_text[:-1]
        word_after = np.concatenate((~space[1:], [False])) & ~new_text[1:]
        blank_before = space_before & (np.concatenate(([0], data[:-1])) == 32)
        first = new_text[:-1] | (space & (~space_before | word_after)) | (~space & space_before & ~blank_before)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        up, down = words.powers(len(data))
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
        pieces, at, inverse = np.unique(words.mix((total[ends] - total[starts]) * down[starts]) | np.uint64(1), return_index=True, return_inverse=True)

        place = (pieces >> np.uint64(8)).astype(np.int64) & (PLACES - 1)
        known = self.keys[place] == pieces
        lengths = np.where(known, self.lengths[place], 0)
        new = np.flatnonzero(~known)
        raw = data.tobytes()
        begin, end = starts[at[new]], ends[at[new]]
        led = (data[begin] == 32) & (end - begin > 1) & ~space[np.minimum(begin + 1, len(data) - 1)]
        new = np.concatenate((new[led], new[~led]))
        led_ids, led_lengths = self._pieces(raw, begin[led], end[led])
        others = self._whole([raw[a:b].decode() for a, b in zip(begin[~led], end[~led], strict=True)])
        lengths[new] = np.concatenate((led_lengths, np.fromiter(map(len, others), np.int64, len(others))))
        begins = np.cumsum(lengths) - lengths
        ids = np.zeros(int(lengths.sum()), dtype=np.uint32)
        old = np.flatnonzero(known)
        ids[_ragged(begins[old], lengths[old])] = self.ids.ravel()[_ragged(place[old] * WIDTH, lengths[old])]
        ids[_ragged(begins[new], lengths[new])] = np.concatenate((led_ids, np.fromiter((i for x in others for i in x), np.uint32)))
        # of two new pieces for one place the last one stays
        small = new[lengths[new] <= WIDTH]
        _, last = np.unique(place[small][::-1], return_index=True)
        small = small[::-1][last]
        self.keys[place[small]], self.lengths[place[small]] = pieces[small], lengths[small]
        self.ids.ravel()[_ragged(place[small] * WIDTH, lengths[small])] = ids[_ragged(begins[small], lengths[small])]

        result = ids[_ragged(begins[inverse], lengths[inverse])]
        bounds = np.concatenate(([0], np.cumsum(lengths[inverse])))[np.searchsorted(starts, offsets)]
        suspects = np.unique(np.searchsorted(offsets, np.flatnonzero(_SUSPECT[data]), side="right") - 1)
        return self._unusual(texts, suspects.tolist(), result, bounds)

    def _unusual(self, texts: pa.Array, suspects: list[int], ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the ids of texts that can't be cut by rule."""
        odd = [i for i in suspects if _UNUSUAL.search(texts[i].as_py())]
        if not odd:
            return ids, bounds
        each = np.split(ids, bounds[1:-1])
        for i, new in zip(odd, self._whole([texts[i].as_py() for i in odd]), strict=True):
            each[i] = np.array(new, dtype=np.uint32)
        return np.concatenate(each), np.concatenate(([0], np.cumsum([len(x) for x in each])))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, which stays from task to task."""
    return Encoder(path)
