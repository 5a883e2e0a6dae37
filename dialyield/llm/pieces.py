"""SentencePiece encoding and decoding of documents, producing the same token ids as the library.

The library is only used to load the model. Texts are split between adjacent characters that never
occur together in a piece, since no merge can cross that boundary. Each distinct chunk is encoded
once by ``PrefixTable``, and Arrow reassembles the ids in order. No shuffle is required.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.llm.byte_pairs import get_tokenizer_path
from dialyield.llm.grouping import select_id_and_text, set_default_arrow_batch_size
from dialyield.llm.prefix_table import PrefixTable
from dialyield.llm.text_arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_list_array,
    text_bytes,
    split_text_batches,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_MARK = " ⁇ "
# Per-worker cache limits: number of chunks, and chunk length in characters.
_MAX_REMEMBERED = 170_000
_MAX_REMEMBERED_SIZE = 32
# Detects models that normalise text or split it by rules other than BPE merges.
_PROBE_TEXT = "  Ｗide ﬁne\ttext,  unbelievably tokenisable: 12345 é \U000e0041 "


def read_vocabulary(model_path: str | None = None) -> dict:
    """Load a model's vocabulary as plain data, replacing space markers with literal spaces.

    The model must use BPE with byte fallback, a dummy prefix and no normalisation.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_path or get_tokenizer_path(DEFAULT_MODEL)
    )
    ids, ranks, byte_ids, surfaces = {}, {}, {}, []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if model.is_byte(piece_id):
            byte_ids[byte := int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([byte]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(_UNKNOWN_MARK.encode() * model.is_unknown(piece_id))
        else:
            ids[piece], ranks[piece] = piece_id, -model.get_score(piece_id)
            surfaces.append(piece.encode())
    vocabulary = {
        "ids": ids,
        "ranks": ranks,
        "byte_ids": byte_ids,
        "surfaces": surfaces,
    }
    is_complete = len(byte_ids) == 256 and set("".join(ids)) <= ids.keys()
    expected = [model.encode(_PROBE_TEXT)]
    if (
        not is_complete
        or Codec(vocabulary).encode(pa.array([_PROBE_TEXT])).to_pylist() != expected
    ):
        raise ValueError(
            "Only merge-type models with byte fallback and no normalisation are supported"
        )
    return vocabulary


class Codec:
    """Encodes and decodes Arrow columns with one vocabulary."""

    def __init__(self, vocabulary: dict) -> None:
        ids = vocabulary["ids"]
        self._table = PrefixTable(ids, vocabulary["ranks"], vocabulary["byte_ids"])
        self._remembered: dict[str, tuple[int, ...]] = {}
        self._surfaces = pa.array(vocabulary["surfaces"], pa.large_binary())
        self._opens_with_space = np.zeros(len(self._surfaces), bool)
        self._opens_with_space[
            [piece_id for piece, piece_id in ids.items() if piece[0] == " "]
        ] = True
        # Characters that occur in multi-character pieces are indexed from 1; all others map to 0.
        bigrams = np.array(
            [
                (ord(a), ord(b))
                for a, b in {pair for piece in ids for pair in zip(piece, piece[1:])}
            ]
        )
        alphabet = np.unique(bigrams)
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[tuple(self._letter[bigrams].T)] = False

    @classmethod
    def of_worker(cls, broadcast_vocabulary: Broadcast) -> "Codec":
        """Get or create this Python worker's codec, so its cache is reused across tasks."""
        vocabulary = broadcast_vocabulary.value
        if "codec" not in vocabulary:
            vocabulary["codec"] = cls(vocabulary)
        return vocabulary["codec"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Empty and null texts produce an empty list."""
        chunks, chunk_bounds = self._chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        get_cached = self._remembered.get
        distinct_chunk_ids = [
            get_cached(chunk) or self._learn(chunk)
            for chunk in dict_encoded.dictionary.to_numpy(False)
        ]
        ids = pa.array(distinct_chunk_ids, pa.list_(pa.int32())).take(
            dict_encoded.indices
        )
        return to_list_array(ids.values, ids.offsets.to_numpy()[chunk_bounds])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, bounds = flatten_list_array(id_lists)
        data, byte_bounds = text_bytes(self._surfaces.take(ids))
        starts = byte_bounds[bounds[:-1]]
        ends = byte_bounds[bounds[1:]]
        non_empty = np.flatnonzero(starts < ends)
        first_piece = ids[np.searchsorted(byte_bounds, starts[non_empty], "right") - 1]
        starts[non_empty] += self._opens_with_space[first_piece]
        return pa.array(
            [_decode_utf8(data[a:b].tobytes()) for a, b in zip(starts, ends)],
            pa.string(),
        )

    def _learn(self, chunk: str) -> tuple[int, ...]:
        ids = tuple(self._table.encode(chunk))
        if len(chunk) <= _MAX_REMEMBERED_SIZE:
            if len(self._remembered) >= _MAX_REMEMBERED:
                # Frequent chunks tend to be cached first, so evict the newer half.
                for _ in range(_MAX_REMEMBERED // 2):
                    self._remembered.popitem()
            self._remembered[chunk] = ids
        return ids

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Add the dummy prefix and split each text. Return all chunks and per-text offsets."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        concatenated = "".join(prefixed).replace(_SPACE_MARK, " ")
        text_bounds = lengths_to_offsets([len(text) for text in prefixed])
        char_ids = self._letter.take(
            np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            char_ids[:-1] * len(self._apart) + char_ids[1:]
        )
        is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        data = (concatenated + " ").encode()
        offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[
            boundaries
        ]
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return chunks, np.searchsorted(boundaries, text_bounds)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def encode_documents(
    docs: DataFrame, model_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, without BOS or EOS, for every row of ``docs``.

    With ``round_trip``, a ``decoded`` column holds the text decoded from the ids. A null or empty
    ``text`` has no ids, null and duplicate ``doc_id`` values pass through, and other columns are
    ignored. The model is loaded on the driver and defaults to one in ``TOKENIZER_DIR``.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            codec = Codec.of_worker(broadcast_vocabulary)
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if round_trip:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + ", decoded string" * round_trip
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and decoded ``text`` for every row of ``encoded_df`` (``doc_id``, ``ids``).

    Null lists, null ids and control ids produce no text. An out-of-vocabulary id raises an error.
    """
    set_default_arrow_batch_size(encoded_df.sparkSession)
    broadcast_vocabulary = encoded_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = Codec.of_worker(broadcast_vocabulary).decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    input_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
