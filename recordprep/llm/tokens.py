"""Token ids of whole columns of text, with each distinct piece of text encoded once.

The vocabularies in use never join characters across the space before a word, nor
across the end of a word and a punctuation mark, so a text may be cut there and its parts
encoded on their own.  Most parts repeat, and a table of known ones stands in for
most of the encoder's work.  The ids are those of encoding each text in one go.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordprep.llm.words import text_bytes

#: First bytes that may follow a space where a text is cut: visible ASCII, and characters beyond it other than
#: those whose first byte is shared with white space or combining marks.
_AFTER_SPACE = np.zeros(256, bool)
_AFTER_SPACE[[*range(0x21, 0x7F), 0xC3, *range(0xC5, 0xCC), *range(0xCE, 0xD6)]] = True
#: Bytes between which a text is cut too: the end of a word, and marks that no special token holds.
_WORD, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_WORD[[b for b in range(128) if chr(b).isalnum()]] = True
_MARK[[*b".,;:!?)"]] = True
#: Parts that a process remembers.
_KNOWN = 2_000_000


class _Parts:
    """Known parts of text and their ids."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.parts, self.ends, self.ids = pa.array([], pa.binary()), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def numbers(self, parts: pa.Array) -> np.ndarray:
        """The number of each part; new ones are encoded."""
        if len(self.parts) > _KNOWN:
            self.clear()
        found = pc.index_in(parts, value_set=self.parts)
        new = parts.filter(found.is_null())
        numbers = np.asarray(found.fill_null(-1)).astype(np.int64)
        numbers[numbers < 0] = len(self.parts) + np.arange(len(new))
        texts = new.cast(pa.string()).to_pylist()
        ids = [x.ids for i in range(0, len(texts), 10_000) for x in self.tokenizer.encode_batch_fast(texts[i:i + 10_000], add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.parts = pa.concat_arrays([self.parts, new])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()))
        return numbers


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, or of the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(1)
def _known_parts(tokenizer: str) -> _Parts:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
    return _Parts(Tokenizer.from_str(tokenizer))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of several ranges, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def encode(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and how many stand before each text (one more entry than texts); null is empty."""
    data, bounds = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & _AFTER_SPACE[data[1:]]
    cut[bounds - 1] = False  # a text's last space doesn't belong to the next text
    cut[1:-1] |= _WORD[data[:-1]] & _MARK[data[1:]]
    cut[bounds] = True
    cuts = np.flatnonzero(cut).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
    known = _known_parts(tokenizer)
    which = known.numbers(parts.dictionary)[np.asarray(parts.indices)]
    starts, sizes = known.ends[which], known.ends[which + 1] - known.ends[which]
    before = np.append(0, np.cumsum(sizes))
    return known.ids[ranges(starts, sizes)], before[np.searchsorted(cuts, bounds)]


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after the ids of each text."""
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
