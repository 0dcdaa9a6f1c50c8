"""Token ids of whole texts; used inside tasks.

The tokenizers library spends most of its time on words it has met before.  Both supported
kinds of tokenizer cut a text at white space, and between a letter or digit and a following
full stop or comma, before they merge anything, so a text's ids are those of its pieces in a
row.  ``Encoder`` cuts many texts there at once, keeps the ids of pieces, and asks the library
for new pieces only.  A text in which such a cut might not be a cut of the tokenizer is encoded
whole."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces kept at a time; beyond it the store starts anew, so memory stays bounded.
KEPT_PIECES = 600_000
#: Bytes of text encoded at a time, but for a longer text.
BYTES_AT_ONCE = 8_000_000
CUT = "\x01"
#: Between two of these a tokenizer may not cut.
UNSAFE = r"[.,][.,]|\x01|<\|"
#: Nor before a stop or comma that follows a sign, nor within white space.
SIGN_BEFORE_STOP = re.compile(r"[\W_][.,]|\s\s")


def text_blocks(batch: pa.RecordBatch, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose ``text`` has a bounded size."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Encoder:
    """Encodes texts with the tokenizer file at ``path``, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = "<|endoftext|>"
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        self.ids: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one call, with the end mark between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == self.mark_id) * 4
        joined = ids.tobytes()
        for piece, start, end in zip(pieces, [0, *(ends + 4).tolist()], [*ends.tolist(), len(joined)], strict=True):
            self.ids[piece] = joined[start:end]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.mark_id is None:
            return [self._whole(t) for t in texts.to_pylist()]
        whole = pc.match_substring_regex(texts, UNSAFE).to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(whole), pa.scalar("", pa.large_string()), texts)
        for sign in " \n.,":
            cut = pc.replace_substring(cut, sign, CUT + sign)
        cut = pc.split_pattern(cut, CUT)
        coded = cut.flatten().dictionary_encode()
        pieces, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.ids) > KEPT_PIECES:
            self.ids = {"": b""}
        if new := [p for p in pieces if p not in self.ids]:
            self._learn(new)

        # Each text's ids: those of its pieces, gathered in a row.
        ids = [self.ids[p] for p in pieces]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts, counts = np.cumsum(sizes) - sizes, sizes[which]
        ends, edges = np.cumsum(counts), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        places = np.repeat(firsts[which] - (ends - counts), counts)
        places += np.arange(len(places))
        joined = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = (np.append(0, ends)[edges] * 4).tolist()
        out = [joined[a:b] for a, b in zip(bounds, bounds[1:])]

        # A piece that ends in a sign holds only if no cut follows the sign.
        signed = np.fromiter((p != "" and p not in (".", ",") and not p[-1].isalnum() for p in pieces), bool, len(pieces))
        with_signs = np.diff(np.append(0, np.cumsum(signed[which]))[edges]) > 0
        for i in np.flatnonzero(whole | with_signs).tolist():
            text = texts[i].as_py()
            if whole[i] or SIGN_BEFORE_STOP.search(text):
                out[i] = self._whole(text)
        return out


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for the file; it outlives the task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
