"""Token ids of whole texts, encoding each different piece once.

The tokenizers meant here lower-case a text and cut it at white space and
between letters and punctuation, so they encode it piece by piece. Batches are
reduced to their different pieces, which a tokenizer encodes; the ids of the
texts are then put together with array operations.
"""

from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nimbus.llm.texthash import WHITE_SPACE, text_slices

# Encoded pieces to remember, and the longest of them in bytes. Ids are kept as
# 32-bit numbers in one string, which takes a fraction of a list's memory.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64

# Kinds of bytes. Apostrophes belong to contractions and <|> to special tokens,
# so they join either neighbour, as do parts of characters beyond ASCII.
_SPACE, _EITHER, _LETTER, _MARK = range(4)
_KIND = np.full(256, _EITHER, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = _MARK
_KIND[list(WHITE_SPACE)] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WordEncoder = Callable[[list[str]], list[list[int]]]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[k] .. starts[k] + lengths[k] - 1`` for each k in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes without white space, the bounds of the pieces in them, and for
    each row the number of pieces before it."""
    kind = _KIND[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if not len(data):
        return data, np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    left, right = kind[:-1], kind[1:]
    edge[1:-1] |= (left != right) & ((np.minimum(left, right) == _SPACE) | (np.minimum(left, right) >= _LETTER))
    cuts = np.flatnonzero(edge)
    filled = kind[cuts[:-1]] != _SPACE
    starts, lengths = cuts[:-1][filled], np.diff(cuts)[filled]
    return data[kind != _SPACE], np.concatenate([[0], np.cumsum(lengths)]), np.searchsorted(starts, offsets)


def encode_texts(columns: Iterator[tuple[pa.Array, pa.Array]], encode: WordEncoder, known: dict[bytes, bytes],
                 end_id: int | None = None) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """``(keys, ids)`` for slices of ``(keys, texts)``; a null text has no ids.

    ``known`` holds pieces encoded before, of the same tokenizer, and may be
    kept from call to call. ``end_id`` is appended to every text.
    """
    for keys, texts in columns:
        for first, end, data, offsets in text_slices(texts):
            if b"<|" not in data.tobytes():  # special tokens are told by their case
                data = _LOWER[data]
            letters, bounds, rows = _pieces(data, offsets)
            words = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
            different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = [known.get(w) for w in different]
            fresh = [at for at, packed in enumerate(ids) if packed is None]
            for at, numbers in zip(fresh, encode([different[at].decode() for at in fresh]) if fresh else ()):
                ids[at] = array("i", numbers).tobytes()
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            flat = np.frombuffer(b"".join(ids), np.int32)
            place = words.indices.to_numpy()
            lengths = sizes[place]
            text_ids = flat[_ragged((np.cumsum(sizes) - sizes)[place], lengths)]
            bounds = np.concatenate([[0], np.cumsum(lengths)])[rows]
            if end_id is not None:
                text_ids = np.insert(text_ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            yield keys.slice(first, end - first), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(text_ids))
            if len(known) > REMEMBERED:  # forget the older half
                for w in list(islice(known, len(known) // 2)):
                    del known[w]
            known.update((different[at], ids[at]) for at in fresh if len(different[at]) <= LONGEST_REMEMBERED)


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens' texts for each list of ids, joined by one space."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), " ")
