"""Encode texts with a SentencePiece model, keep the source bytes of every piece, and decode pieces again.

A text is first normalised with the character map compiled into the model: at each
place the longest key of the map is replaced. For every byte of the result the
source byte that it comes from is noted, so each piece leads back to a span of
the text as it was given.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as messages

from riskloom.llm.tables import corpus_table

SPACE, MARK = " ", "▁"
#: Characters of the distinct words whose pieces a task keeps at a time.
CACHE_CHARS = 8_000_000


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements that a model's compiled character map holds.

    It is the size of a double-array trie, the trie as 32-bit units, and the
    replacements, each ended by a zero byte. A unit holds the byte that leads to
    it, the way to its children, and whether a key ends there.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4 : 4 + size], np.uint32).astype(np.int64), compiled[4 + size :]
    ahead = (units >> 10) << ((units & (1 << 9)) >> 6)
    rules, places, keys = {}, np.array([ahead[0]]), [b""]
    while keys:
        children = places[:, None] ^ np.arange(1, 256)
        known = children < len(units)
        found = np.where(known, units[np.where(known, children, 0)] & ((1 << 31) | 0xFF), -1) == np.arange(1, 256)
        parent, byte = np.nonzero(found)
        places, keys = children[parent, byte], [keys[p] + bytes([b + 1]) for p, b in zip(parent, byte)]
        ends = (units[places] >> 8) & 1 == 1
        places = places ^ ahead[places]
        for k in np.flatnonzero(ends):
            start = int(units[places[k]] & ((1 << 31) - 1))
            rules[keys[k].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return rules


class PieceEncoder:
    """One model, ready to encode and decode in a task."""

    def __init__(self, model: bytes):
        proto = messages.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark the end of words aren't supported")
        self.spec = messages.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.rules = character_map(self.spec.precompiled_charsmap)
        self.rules |= {p.piece: p.piece for p in proto.pieces if p.type == p.USER_DEFINED}
        self.longest = max(map(len, self.rules), default=0)
        one = "".join(re.escape(k) for k in self.rules if len(k) == 1)
        second = "".join(map(re.escape, {k[1] for k in self.rules if len(k) > 1}))
        starts = [f"[{one}]"] * bool(one) + [f".(?=[{second}])"] * bool(second)
        self.starts = re.compile("|".join(starts), re.DOTALL) if starts else None
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces for texts that are normalised already.
        proto.normalizer_spec.CopyFrom(messages.NormalizerSpec(
            name="identity", precompiled_charsmap=b"", add_dummy_prefix=False, remove_extra_whitespaces=False,
            escape_whitespaces=False))
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # No piece goes on from a word to the next, unless the model has some that do.
        across = any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces)
        self.words = re.compile(".+" if across else f"{MARK}+[^{MARK}]*|[^{MARK}]+", re.DOTALL)
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and the source byte of each of its bytes."""
        source = text.encode()
        if not self.starts or not self.starts.search(text):
            return source, np.arange(len(source))
        done, at, parts, origins = 0, 0, [], []  # characters, source bytes

        def copy(end: int) -> None:
            nonlocal at
            run = text[done:end].encode()
            parts.append(run)
            origins.append(np.arange(at, at + len(run)))
            at += len(run)

        place = 0
        while hit := self.starts.search(text, place):
            place = hit.start()
            size = next((n for n in range(self.longest, 0, -1) if text[place : place + n] in self.rules), 0)
            if not size:
                place += 1
                continue
            # A slice at the end of the text may be shorter than asked for.
            key = text[place : place + size]
            copy(place)
            parts.append(self.rules[key].encode())
            origins.append(np.full(len(parts[-1]), at))
            at += len(key.encode())
            done = place = place + len(key)
        copy(len(text))
        return b"".join(parts), np.concatenate(origins)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and the source byte of each of its bytes, with the end of the last one."""
        replaced, origin = self._replaced(text)
        end = len(text.encode())
        body = np.frombuffer(replaced, np.uint8)
        if self.spec.remove_extra_whitespaces:
            blank = body == 32
            stays = ~(blank & np.append(True, blank[:-1])) if len(body) else blank
            body, origin = body[stays], origin[stays]
            if len(body) and body[-1] == 32:
                body, origin, end = body[:-1], origin[:-1], origin[-1]
        if self.spec.add_dummy_prefix and len(body):
            body, origin = np.append(np.uint8(32), body), np.append(origin[0], origin)
        out = body.tobytes().decode()
        if self.spec.escape_whitespaces:
            out, origin = out.replace(SPACE, MARK), np.repeat(origin, np.where(body == 32, len(MARK.encode()), 1))
        return out, np.append(origin, end)

    def _ids(self, words: list[str]) -> np.ndarray:
        """Ids of the words' pieces in a row; words met before are looked up."""
        new = list(set(words).difference(self.known))
        if self.kept > CACHE_CHARS:
            self.known.clear()
            self.kept, new = 0, list(set(words))
        self.known.update((word, array("i", ids).tobytes()) for word, ids in zip(new, self.splitter.encode(new, num_threads=1)))
        self.kept += sum(map(len, new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text's pieces, and where each starts and ends in its UTF-8 bytes.

        A character that only byte pieces can write is the span of each of its bytes.
        """
        normal, origin = self.normalise(text)
        ids = self._ids(self.words.findall(normal))
        sizes = self.sizes[ids]
        if (ids == self.splitter.unk_id()).any():  # an unknown piece is as long as what it stands for
            sizes = np.array([len(p.encode()) for p in self.splitter.encode(normal, out_type=str)])
        ends = np.cumsum(sizes)
        return ids, origin[ends - sizes].astype(np.int32), origin[ends].astype(np.int32)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            found = [encoder.encode(t.as_py()) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), *(_lists([f[i] for f in found]) for i in range(3))],
                                             ["_row", "_ids", "_starts", "_ends"])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    decode = _encoder(model).decoder.decode
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            texts = [decode(ids.values.to_pylist()) if ids.is_valid and len(ids.values) else "" for ids in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["_row", "_text"])


def _carried(df: DataFrame, *without: str) -> F.Column:
    # A struct needs a field even if there is nothing else to carry.
    return F.struct(F.lit(0).cast("int").alias("_none"), *[F.col(f"`{c}`") for c in df.columns if c not in without])


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``starts`` and ``ends`` of the text's pieces in place of the text.

    Starts and ends are bytes of the text in UTF-8, ends exclusive; they never fall. No begin or end
    ids are added. Null and empty texts have no pieces. Columns named like the new
    ones are replaced; all rows stay, repeated ones too. An empty table gives an empty table.
    """
    new = ("ids", "starts", "ends")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(_carried(docs, text_col, *new).alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    out = rows.mapInArrow(lambda it: _encode(it, shared.value),
                          f"_row {rows.schema['_row'].dataType.simpleString()}, _ids array<int>, _starts array<int>, _ends array<int>")
    return out.select("_row.*", *[F.col(f"_{c}").alias(c) for c in new]).drop("_none")


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its pieces in place of their ids; null or no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(_carried(encoded, ids_col, text_col).alias("_row"), F.col(ids_col).cast("array<int>").alias("_ids"))
    out = rows.mapInArrow(lambda it: _decode(it, shared.value), f"_row {rows.schema['_row'].dataType.simpleString()}, _text string")
    return out.select("_row.*", F.col("_text").alias(text_col)).drop("_none")


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, bytes that the pieces cover, and digest of the decoded text.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, unless a path is given.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode_texts(corpus_table(spark, folder, "documents").select("doc_id", "text"), model)
    counted = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)) - F.coalesce(F.try_element_at("starts", F.lit(1)), F.lit(0))).cast("long").alias("covered_bytes"),
        "ids")
    decoded = decode_pieces(counted, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "covered_bytes")
