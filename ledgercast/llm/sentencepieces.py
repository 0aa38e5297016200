"""SentencePiece encoding that keeps every piece's place in the original text.

A text is normalised by the longest matching prefixes in the model's compiled
character map, noting for every normalised byte the source byte that it came
from.  The library splits the text into pieces; each piece's place in the
normalised text then gives its byte span in the original.
"""

from __future__ import annotations

import hashlib
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgercast.llm.files import on_executors

META = "▁"
#: Words whose pieces each Python worker remembers: about 20 MB.
REMEMBERED = 100_000


class CharacterMap:
    """A model's normalisation rules: a double-array trie from source strings to replacements."""

    def __init__(self, spec):
        self.spec = spec
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]

    def _longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Bytes taken by the longest rule that matches at ``at``, and what replaces them."""
        taken = value = 0
        if self.units:
            node = self._offset(self.units[0])
            for i in range(at, len(data)):
                node ^= data[i]
                unit = self.units[node]
                if unit & 0x800000FF != data[i]:
                    break
                node ^= self._offset(unit)
                if unit >> 8 & 1:
                    taken, value = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if taken:
            return taken, self.replacements[value:self.replacements.index(0, value)]
        width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
        return width, data[at:at + width]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << (8 if unit >> 9 & 1 else 0)

    def normalise(self, text: str) -> tuple[bytes, list[int]]:
        """The normalised text in UTF-8 and, for each of its bytes and its end, the source byte."""
        data, out, source = text.encode(), bytearray(), []
        space = META.encode() if self.spec.escape_whitespaces else b" "
        squeeze, at = self.spec.remove_extra_whitespaces, 0
        chunks = []
        while at < len(data):
            taken, replacement = self._longest(data, at)
            chunks.append((at, replacement))
            at += taken
        end = len(data)
        if squeeze:
            while chunks and not chunks[0][1].strip(b" "):
                del chunks[0]
        if self.spec.add_dummy_prefix and chunks:
            out += space
            source += [chunks[0][0]] * len(space)
        after_space = squeeze
        for at, replacement in chunks:
            if after_space and squeeze:
                replacement = replacement.lstrip(b" ")
            if replacement:
                after_space = replacement.endswith(b" ")
                replacement = replacement.replace(b" ", space)
                out += replacement
                source += [at] * len(replacement)
        while squeeze and out.endswith(space):
            end = source[-len(space)]
            del out[-len(space):], source[-len(space):]
        return bytes(out), [*source, end]


class Encoder:
    """Encodes whole texts as the library does, with each piece's source bytes."""

    def __init__(self, content: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(content)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.characters = CharacterMap(proto.normalizer_spec)
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        unknown = sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN
        self.lengths = np.array([1 if p.type == byte else 0 if p.type == unknown else len(p.piece.encode())
                                 for p in proto.pieces])
        self.unknown = self.processor.unk_id()
        spec = proto.normalizer_spec
        # Without rules, and without pieces that go on past a space, the words of
        # a text are encoded alike wherever they stand, and only spaces change length.
        self.by_word = (not spec.precompiled_charsmap and spec.add_dummy_prefix and spec.escape_whitespaces
                        and not spec.remove_extra_whitespaces and proto.trainer_spec.byte_fallback
                        and not any(re.search(f"[^{META}]{META}", p.piece) for p in proto.pieces))
        self.source_lengths = self.lengths - [(len(META.encode()) - 1) * p.piece.count(META) for p in proto.pieces]
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source byte at which each piece ends."""
        ids = np.array(self.processor.encode(text), np.uint32)
        _, source = self.characters.normalise(text)
        lengths = self.lengths[ids]
        if self.unknown in ids:
            pieces = self.processor.encode(text, out_type=str)
            lengths = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], lengths)
        return ids, np.array(source, np.uint32)[np.cumsum(lengths, dtype=np.int64)]

    def _word(self, word: str) -> bytes:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        known = self.words[word] = array("I", self.processor.encode(word)).tobytes()
        return known

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text's pieces, and where each piece ends in its UTF-8 bytes.

        A piece begins where the one before it ends; the first begins at 0.
        """
        if not text or not self.by_word or META in text or text[-1] == " ":
            return self._whole(text)
        if "  " in text or text[0] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]+", " " + text)]
        else:
            words = text.split(" ")
        known, new = self.words, self._word
        ids = np.frombuffer(b"".join([known.get(w) or new(w) for w in words]), np.uint32)
        # The first word has the space that the model puts before every text.
        return ids, np.cumsum(self.source_lengths[ids]) - 1

    def with_ends(self, ids: np.ndarray) -> np.ndarray:
        """The ids between the model's begin and end ids."""
        return np.concatenate(([self.processor.bos_id()], ids, [self.processor.eos_id()])).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def encode_documents(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: the text's ids and each piece's end, as arrays.

    ``pieces.ids`` has the begin id first and the end id last; ``pieces.ends``
    has the byte of the original text at which each piece between them ends.
    Null texts count as empty.
    """
    encoder = on_executors(docs.sparkSession, model, Encoder)

    @F.arrow_udf("struct<ids: array<int>, ends: array<long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        ids, ends = [], []
        for t in texts:
            found, places = encoder().encode(t.as_py() or "")
            ids.append(encoder().with_ends(found).astype(np.int32))
            ends.append(places.astype(np.int64))
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int64()))],
                                          ["ids", "ends"])

    return docs.withColumn("pieces", pieces(F.col(text)))


def round_trips(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of each text's encoding and of the text decoded from it, one row per row.

    ``ids_sha256`` covers all ids as little-endian 32-bit integers, begin and end
    ids included; ``spans_sha256`` the pieces' ends as little-endian 64-bit
    integers; ``decoded_sha256`` the decoded text in UTF-8.  Null texts count as
    empty.
    """
    encoder = on_executors(docs.sparkSession, model, Encoder)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, spans_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            found, ends = encoder().encode(t.as_py() or "")
            ids = encoder().with_ends(found)
            rows.append({"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
                         "decoded_sha256": hashlib.sha256(encoder().decode(ids).encode()).hexdigest(),
                         "spans_sha256": hashlib.sha256(ends.astype("<i8").tobytes()).hexdigest()})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), *((n, pa.string()) for n in (
            "ids_sha256", "decoded_sha256", "spans_sha256"))]))

    return docs.select(F.col(key).alias(key), digests(F.col(text)).alias("made")).select(key, "made.*")
