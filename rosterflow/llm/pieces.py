"""Encode texts with a SentencePiece BPE model, keeping for every piece its place in the original bytes.

The text is first normalised with the model's compiled character map: at each place the longest prefix that the map
knows is replaced. The source place of every normalised byte is recorded, so each piece can be traced to the bytes it
came from. Merging stays with the sentencepiece library, and the ids are exactly those of its encode().

No piece of a usual BPE model runs on past a word into the next space, so each worker encodes a word once and remembers
its ids. A model with such pieces gets whole texts instead.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

ENCODED = "struct<ids: array<int>, starts: array<int>, ends: array<int>, decoded: string>"
SPACE = "▁"
#: Words that a worker remembers before it starts anew.
MEMORY = 300_000


class CharacterMap:
    """The compiled map of a model: a double-array trie of UTF-8 prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of data[at:] and what replaces it."""
        node, found = self._children(0), None
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            has_value = unit >> 8 & 1
            node ^= self._offset(unit)
            if has_value:
                text = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[text : self.replacements.index(0, text)]
        return found

    def _children(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << (unit >> 6 & 8)

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Replaced bytes, and for each the start and end of its source."""
        if not self.units:
            at = np.arange(len(data) + 1, dtype=np.int32)
            return data, at[:-1], at[1:]
        out, starts, ends, at = bytearray(), [], [], 0
        while at < len(data):
            known = self.longest(data, at)
            if known is None:
                size = 1
                while at + size < len(data) and data[at + size] & 0xC0 == 0x80:
                    size += 1
                known = size, data[at : at + size]
            size, text = known
            out += text
            starts += [at] * len(text) if len(text) != size or text != data[at : at + size] else range(at, at + size)
            ends += [at + size] * len(text) if text != data[at : at + size] else range(at + 1, at + size + 1)
            at += size
        return bytes(out), np.array(starts, np.int32), np.array(ends, np.int32)


class Encoder:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.remove_extra_whitespaces or not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that remove white space or mark the ends of words aren't supported")
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.whole = SentencePieceProcessor(model_proto=model)
        self.end = self.whole.eos_id()
        spec.precompiled_charsmap = b""
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [p.piece for p in proto.pieces]
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.sizes = np.array(
            [1 if p.type == byte else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], np.int32
        )
        self.sizes[self.end] = 0
        self.by_word = self.prefix and SPACE in pieces and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of normalised texts, each with the end id."""
        if not self.by_word:
            return self.plain.encode(texts, add_eos=True, num_threads=1, return_type="numpy")
        split = [self._words(text) for text in texts]
        new = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = list(set().union(*split))
        self.known.update(zip(new, [array("i", ids).tobytes() for ids in self.plain.encode(new, num_threads=1)]))
        self.known[""] = array("i", [self.whole.piece_to_id(SPACE)]).tobytes()
        end = array("i", [self.end]).tobytes()
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, words), end]), np.int32) for words in split]

    def _words(self, text: str) -> list[str]:
        """Parts to encode alone, each without the space before it: the library puts one before each text it gets."""
        if "  " in text or SPACE in text or text[:1] == " " or text[-1:] == " ":
            return [word[1:] for word in self.words.findall(" " + text)]
        return text.split(" ") if text else []

    def spans(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last source byte of each piece; the end id and the space put before the text take none."""
        last = np.cumsum(self.sizes[ids]) - (1 if self.prefix and len(ids) > 1 else 0)
        first = np.maximum(last - self.sizes[ids], 0)
        at = np.append(starts, sizes).astype(np.int32)
        to = np.concatenate([[0], ends]).astype(np.int32)
        return at[np.minimum(first, len(starts))], np.maximum(to[last], at[np.minimum(first, len(starts))])


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode(text: Column, model_file: str | os.PathLike) -> Column:
    """ids of each text with an end id, the source bytes from starts to ends of each piece, and the ids decoded again.

    The driver reads the model file and sends it along, so workers need no copy. Missing texts are encoded as empty
    ones: an end id alone.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(column: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        sources = [(text or "").encode() for text in column.to_pylist()]
        plain = [encoder.characters.apply(data) for data in sources]
        ids = encoder.ids([text.decode() for text, _, _ in plain])
        places = [encoder.spans(i, s, e, len(d)) for i, (_, s, e), d in zip(ids, plain, sources)]
        starts, ends = [first for first, _ in places], [last for _, last in places]
        decoded = encoder.whole.decode(ids, num_threads=1) if ids else []
        offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *part])))
            for part in (ids, starts, ends)
        ]
        return pa.StructArray.from_arrays([*lists, pa.array(decoded, pa.string())], ["ids", "starts", "ends", "decoded"])

    return F.arrow_udf(run, ENCODED)(text)
