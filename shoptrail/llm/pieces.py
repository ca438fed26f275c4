"""SentencePiece encoding and decoding using suffix-array matching.

Each task concatenates the distinct words of a chunk and builds a suffix array over them. Binary searches find all
occurrences of each piece, which are sorted by position into a lattice. The path through the lattice is chosen by score
for a unigram model, and by which pieces the merges allow to be adjacent for a BPE model. The resulting ids match
SentencePiece's own output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shoptrail.llm.arrays import (
    build_binary_array,
    factorize,
    flatten_bytes,
    flatten_lists,
    build_list_array,
)
from shoptrail.llm.frames import annotate, get_chunk_slices
from shoptrail.llm.piece_lattice import encode_words
from shoptrail.llm.piece_model import PieceModel

_LATTICE_BYTES = 1 << 19


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, ``n_pieces`` and ``round_trips`` (whether the ids decode to the text).

    A text round-trips unless the model normalises it or lacks one of its characters, or it contains U+2581, the
    space marker. Invalid UTF-8 is replaced with U+FFFD. A null or empty text has no pieces. No shuffle is required.
    See `frames` for how duplicate rows, null ids, extra columns and empty tables are handled.
    """
    schema = "piece_ids array<int>, n_pieces long, round_trips boolean"
    return annotate(
        docs, partial(_encode_and_verify, model), schema, make_valid_utf8("text")
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids`` into a new ``decoded_text`` column.

    A null list is treated as empty. Null or out-of-range ids map to the unknown piece, control pieces produce no
    output, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return annotate(
        df, lambda ids: [decode_lists(model, ids)], "decoded_text string", "piece_ids"
    )


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text as a list of piece ids."""
    content, text_offsets = flatten_bytes(model.normalise(texts))
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[1:-1] = is_space[1:] > is_space[:-1]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    codes, words = factorize(build_binary_array(content, word_offsets))

    encoded = [
        build_list_array(*encode_words(model, words[chunk]))
        for chunk in get_chunk_slices(words, _LATTICE_BYTES)
    ]
    ids, id_offsets = flatten_lists(
        pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks().take(codes)
    )
    return build_list_array(
        ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
    )


def decode_lists(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids, list_offsets = flatten_lists(id_lists)
    ids = ids.fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    content, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    starts = piece_offsets[list_offsets[:-1]]
    ends = piece_offsets[list_offsets[1:]]
    if model.dummy_prefix:
        non_empty = starts < ends
        starts[non_empty] += model.opens_word[
            ids[np.searchsorted(piece_offsets, starts[non_empty], "right") - 1]
        ]
    texts = [
        content[start:end].decode(errors="replace")
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.array(texts, pa.string())


def _encode_and_verify(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    ids = encode_texts(model, texts)
    return [
        ids,
        pc.list_value_length(ids),
        pc.equal(decode_lists(model, ids), texts.fill_null("")),
    ]
