"""SentencePiece encoding that knows where every piece comes from, and decoding.

A text is first normalised: at each place the longest key of the model's compiled character map
is replaced, and spaces become the visible mark ``▁``.  Every byte of the normalised text
remembers its source byte.  The sentencepiece library cuts the normalised text into pieces, told
to change nothing more in it, and each piece is projected to a span of the original text.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MARK = "▁"
UNKNOWN, CONTROL, BYTE = 2, 3, 6  # kinds of pieces in a model file

codecs.register_error("one_mark_a_byte", lambda e: ("�" * (e.end - e.start), e.end))


class CharacterMap:
    """The compiled character map: a double-array trie of UTF-8 keys, then the replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at ``at``."""
        found, units = None, self.units
        node = _children(units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            unit = units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= _children(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found:
            start = found[1]
            return found[0], self.replacements[start:self.replacements.index(b"\0", start)]
        return None


def _children(unit: int) -> int:
    return unit >> 10 << (unit >> 6 & 8)


class Normaliser:
    def __init__(self, compiled: bytes, prefix: bool, trim: bool):
        self.map = CharacterMap(compiled) if compiled else None
        self.prefix, self.trim = prefix, trim

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and, for each of its bytes and for its end, the source byte.

        No such list is made where a mark was set before the text and for each space, but nothing
        else changed: pieces then are as long as what they cover.
        """
        if not self.map and not self.trim and MARK not in text:
            return (MARK if self.prefix and text else "") + text.replace(" ", MARK), None
        source = text.encode("utf-8", "replace")
        out, origin = self._replace(source)
        marks = np.where(np.frombuffer(out, np.uint8) == 32, 3, 1)  # a space becomes a mark of three bytes
        origin = np.repeat(origin, np.append(marks, 1))
        shown = out.decode("utf-8").replace(" ", MARK)
        if self.prefix and source and (out or not self.trim):
            return MARK + shown, np.concatenate([np.repeat(origin[:1], 3), origin])
        return shown, origin

    def _replace(self, source: bytes) -> tuple[bytes, np.ndarray]:
        out, origin = bytearray(), []
        at, after_space = 0, self.trim
        while at < len(source):
            rule = self.map and self.map.longest(source, at)
            if rule:
                used, new = rule
            else:
                used = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                new = source[at:at + used]
            if after_space:
                new = new.lstrip(b" ")
            out += new
            origin += [at] * len(new) if rule else range(at, at + len(new))
            if new:
                after_space = self.trim and new.endswith(b" ")
            at += used
        origin.append(at)
        if self.trim:
            del out[len(out.rstrip(b" ")):]
        return bytes(out), np.array(origin[:len(out) + 1])


class PieceModel:
    """A model file for encoding with source spans, and for decoding."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        spec, kinds = model.normalizer_spec, np.array([p.type for p in model.pieces])
        self.normalise = Normaliser(spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        self.prefix = spec.add_dummy_prefix
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.controls = kinds == CONTROL
        values = dict(zip(np.flatnonzero(kinds == BYTE).tolist(), range(256)))
        outside = {CONTROL: b"", UNKNOWN: model.trainer_spec.unk_surface.encode()}
        #: What each piece stands for in a text, and its bytes in a normalised text.
        self.bytes = [bytes([values[i]]) if i in values else outside[p.type] if p.type in outside
                      else p.piece.replace(MARK, " ").encode() for i, p in enumerate(model.pieces)]
        self.widths = np.array([i in values or (p.type not in outside) * len(p.piece.encode())
                                for i, p in enumerate(model.pieces)], np.int64)
        self.lengths = np.where(self.widths, list(map(len, self.bytes)), 0)
        # The text comes normalised.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.cut = SentencePieceProcessor(model_proto=model.SerializeToString()).encode

    def encode(self, text: str) -> list[int]:
        """Ids of the pieces, without begin and end."""
        return self.cut(self.normalise(text)[0])

    def encode_spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end, and the first and last source byte offset of each."""
        normalised, origin = self.normalise(text)
        ids = np.array([self.begin, *self.cut(normalised), self.end], np.int32)
        bounds = np.zeros(len(ids) + 1, np.int64)
        np.cumsum((self.lengths if origin is None else self.widths)[ids], out=bounds[1:])
        bounds = np.maximum(bounds - self.prefix, 0) if origin is None else origin[bounds]
        return ids, bounds[:-1].astype(np.int32), bounds[1:].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of pieces; bytes that form no character become U+FFFD each."""
        ids = np.asarray(ids, np.int64)
        parts = np.split(ids, np.flatnonzero(self.controls[ids]))  # a character never reaches over these
        text = "".join(b"".join(map(self.bytes.__getitem__, p.tolist())).decode("utf-8", "one_mark_a_byte") for p in parts)
        first = next((i for i in ids if self.bytes[i]), self.begin)
        marked = self.prefix and self.widths[first] > 1 and text.startswith(" ")  # set before the first word
        return text[1:] if marked else text


@lru_cache(maxsize=2)
def load_model(model_file: str) -> PieceModel:
    """One model for all tasks of a worker process."""
    return PieceModel(model_file)


def model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encodes every whole text.

    ``model_file`` lies on every machine (default: ``piece_bpe_32k.model`` in the folder of the
    environment variable TOKENIZER_DIR).  Returns ``doc_id``, ``ids`` (with begin and end), and
    ``starts`` and ``ends``, the byte span of the original text that each piece covers.  A null
    text counts as empty: begin and end only.  Repeated rows each get a row; other columns are
    ignored.
    """
    path = model_path(model_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(path)
        for batch in batches:
            for i in range(0, len(batch), 500):  # the arrays are larger than the texts
                part = batch.iloc[i:i + 500]
                rows = [model.encode_spans(t or "") for t in part["text"]]
                out = pd.DataFrame(rows, columns=["ids", "starts", "ends"])
                out.insert(0, "doc_id", part["doc_id"].array)
                yield out

    texts = docs.select(F.col("doc_id").cast("string"), "text")  # pandas would round large ids beside a null
    encoded = texts.mapInPandas(encode, "doc_id string, ids array<int>, starts array<int>, ends array<int>")
    return encoded.withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_texts(ids: Column, model_file: str | None = None) -> Column:
    """The text that a column of ids stands for."""
    path = model_path(model_file)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(load_model(path).decode)

    return decode(ids)


def packed_digest(ids: Column) -> Column:
    """SHA-256 of ids packed as little-endian unsigned 32-bit integers."""
    from hashlib import sha256

    @F.pandas_udf("string")
    def digest(column: pd.Series) -> pd.Series:
        return column.map(lambda x: sha256(np.asarray(x, "<u4").tobytes()).hexdigest())

    return digest(ids)
