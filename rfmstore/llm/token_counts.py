"""Token counts of whole documents, however long, with a byte-pair tokenizer.

Short texts are encoded as they are. A long text is encoded in chunks that overlap. Where both
chunks hold the same token at the same place, their tokens are joined there: byte-pair merging is
local, so a row of tokens is the encoding of a text exactly if every two neighbours are, and a token
common to both chunks leaves no pair that neither encoder has seen. Overlaps that share no token are
doubled. A worker thus never holds the encoder's state of more than a few chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

CHUNK = 1 << 17  # characters
OVERLAP = 1 << 9

Encoder = Callable[[str], list[int]]


@lru_cache(maxsize=2)
def load_encoder(model: bytes) -> tuple[Encoder, np.ndarray]:
    """The encoder of a serialized sentencepiece model, and how many characters each token covers.

    A character outside the vocabulary becomes one token per byte; its first byte counts for it.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, kinds = proto.normalizer_spec, proto.SentencePiece
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
        raise ValueError("the tokenizer must be a byte-pair model with byte fallback")
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
        raise ValueError("the tokenizer must leave texts as they are and put a space before them")
    if any(piece.type == kinds.USER_DEFINED for piece in proto.pieces):
        raise ValueError("the tokenizer must have no symbols besides its byte pairs")
    covered = [
        int(piece.piece[3:5], 16) not in range(0x80, 0xC0) if piece.type == kinds.BYTE else len(piece.piece)
        for piece in proto.pieces]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda text: processor.encode(text, num_threads=1), np.array(covered, np.int64)


def encode_chunk(text: str, start: int, stop: int, encode: Encoder, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of ``text[start:stop]`` and where each begins; the space put before it is at ``start - 1``."""
    tokens = np.array(encode(text[start:stop]), np.int32)
    widths = covered[tokens]
    if stop > start and widths.sum() != stop - start + 1:
        raise ValueError("the tokenizer changed the text, so its tokens have no places in it")
    return tokens, np.cumsum(widths) - widths + start - 1


def token_ids(text: str, encode: Encoder, covered: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The tokens of a whole text, encoded in chunks of about ``chunk`` characters.

    An overlap that had to grow is followed by as much new text, so that even a text of one
    repeated character is read a bounded number of times.
    """
    if len(text) <= chunk:
        return np.array(encode(text), np.int32)
    stop, done = chunk, []
    tokens, begins = encode_chunk(text, 0, stop, encode, covered)
    while stop < len(text):
        wide = overlap
        while True:
            start, end = max(0, stop - wide), min(len(text), stop + max(chunk, wide))
            more, places = encode_chunk(text, start, end, encode, covered)
            if start == 0:
                done, here, there = [], 0, 0
                break
            here, there = common_token(tokens, begins, more, places, start, covered)
            if here is not None:
                break
            wide *= 2
        done.append(tokens[:here])
        tokens, begins, stop = more[there:], places[there:], end
    return np.concatenate([*done, tokens])


def common_token(
    tokens: np.ndarray, begins: np.ndarray, more: np.ndarray, places: np.ndarray, start: int, covered: np.ndarray
) -> tuple[int | None, int | None]:
    """Indexes of the first token that two overlapping encodings share from ``start`` on, or None."""
    own = np.flatnonzero((begins >= start) & (covered[tokens] > 0))
    other = np.flatnonzero((places <= begins[-1]) & (covered[more] > 0))
    _, i, j = np.intersect1d(begins[own], places[other], assume_unique=True, return_indices=True)
    same = np.flatnonzero(tokens[own[i]] == more[other[j]])
    return (int(own[i[same[0]]]), int(other[j[same[0]]])) if len(same) else (None, None)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Bytes and tokens of every whole text.

    ``model_path`` names a sentencepiece byte-pair model; it is read once where the job is planned
    and shipped with it. Tokens are those of the library itself, without begin or end marks; texts
    that spell a special token are ordinary text. Returns one row per input row: doc_id, n_bytes
    (of the text in UTF-8) and n_tokens. A null or empty text has neither bytes nor tokens. Rows
    that repeat an id are counted one by one; other columns are ignored.
    """
    model = Path(model_path).read_bytes()
    load_encoder(model)  # refuse an unsuitable tokenizer before any work starts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, covered = load_encoder(model)
        for batch in batches:
            tokens = [len(token_ids(text.as_py() or "", encode, covered)) for text in batch["text"]]
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], size, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
