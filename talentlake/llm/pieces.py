"""SentencePiece encoding that tells which bytes of the original text each piece stands for.

The text is normalised here once more, by the rules compiled into the model, while the source of
every normalised byte is recorded. Pieces follow each other in the normalised text, so their
lengths give their place there and the record gives their place in the original.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from talentlake.llm.tables import documents

SPACE = "▁".encode()
CHUNK_ROWS = 256


class CharacterMap:
    """The model's replacements: a double-array trie of byte strings, each leading to its replacement."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = struct.unpack(f"<{size // 4}I", compiled[4:4 + size])
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of ``text[at:]`` and its replacement, or one character as it is."""
        lead = text[at]
        length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        found = text[at:at + length]
        if not self.units:
            return length, found
        unit = self.units[0]
        node = self._children(unit, 0)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node = self._children(unit, node)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                length, found = end + 1 - at, self.replacements[begin:self.replacements.index(b"\0", begin)]
        return length, found

    @staticmethod
    def _children(unit: int, node: int) -> int:
        return node ^ (unit >> 10) << ((unit & 1 << 9) >> 6)


class Encoder:
    """Ids and original byte spans by a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rules = spec.normalizer_spec
        self.suffix = spec.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else -1 if p.type == kinds.UNKNOWN else len(p.piece.encode())
                                 for p in spec.pieces])

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the place in ``text`` that it comes from."""
        squeeze, space = self.rules.remove_extra_whitespaces, SPACE if self.rules.escape_whitespaces else b" "
        parts, at = [], 0
        while at < len(text):
            length, found = self.map.longest(text, at)
            parts.append((found, at, at + length))
            at += length
        if squeeze:
            while parts and parts[0][0].strip(b" ") == b"":
                parts.pop(0)
            while parts and parts[-1][0].strip(b" ") == b"":
                parts.pop()
        out, source, after_space = [], [], squeeze
        for found, begin, _ in parts:
            if squeeze and after_space:
                found = found.lstrip(b" ")
            if found:
                after_space = found.endswith(b" ")
                same = found == text[begin:begin + len(found)] and b" " not in found
                found = found.replace(b" ", space)
                out.append(found)
                source += range(begin, begin + len(found)) if same else [begin] * len(found)
        end = parts[-1][2] if parts else 0
        if self.rules.add_dummy_prefix and parts:
            if self.suffix:
                out.append(space)
                source += [end] * len(space)
            else:
                out.insert(0, space)
                source = [parts[0][1]] * len(space) + source
        return b"".join(out), np.array([*source, end])

    def sources(self, text: bytes) -> np.ndarray:
        """Where each normalised byte comes from; without replacements, only spaces change their length."""
        if self.map.units or self.rules.remove_extra_whitespaces or self.suffix or not text:
            return self.normalised(text)[1]
        width = len(SPACE) if self.rules.escape_whitespaces else 1
        wide = np.where(np.frombuffer(text, np.uint8) == 0x20, width, 1)
        wide[0] += width * self.rules.add_dummy_prefix
        return np.append(np.repeat(np.arange(len(text), dtype=np.int32), wide), len(text))

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """For each text its ids and where each piece begins and ends, in bytes of the text."""
        for text, ids in zip(texts, self.library.encode(texts, num_threads=1)):
            lengths, sources = self.lengths[ids] if ids else np.empty(0, int), self.sources(text.encode())
            if (lengths < 0).any():
                known = self.library.encode(text, out_type="immutable_proto").pieces
                lengths = np.where(lengths < 0, [len(p.piece.encode()) for p in known], lengths)
            ends = np.cumsum(lengths)
            if len(ids) and ends[-1] != len(sources) - 1:
                raise ValueError("the pieces do not cover the normalised text")
            yield ids, sources[ends - lengths], sources[ends]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, begins, ends) of every whole text by a serialized SentencePiece model.

    ``begins`` and ``ends`` are byte positions in the UTF-8 text. Null and empty texts have no
    pieces. Rows are encoded one by one, so repeated and null ids come out as they went in. Other
    columns are not read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                found = list(encoder.encode([t or "" for t in part.column(1).to_pylist()]))
                bounds = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in found]), pa.int32())
                flat = [np.concatenate([np.asarray(f[k], np.int32) for f in found]) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.ListArray.from_arrays(bounds, pa.array(x)) for x in flat]],
                    ["doc_id", "ids", "begins", "ends"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, ids array<int>, begins array<int>, ends array<int>")


def decode_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids, a digest of them, and a digest of the text they decode to."""
    shipped = encoded.sparkSession.sparkContext.broadcast(model)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=shipped.value)
        for batch in batches:
            rows = []
            for ids in batch.column(1):
                ids = ids.values.to_pylist()
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256((library.decode(ids) if ids else "").encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        digested, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document with the 32k vocabulary in the folder ``tokenizers``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return decode_digests(encode_documents(documents(spark, data_dir), model), model)
