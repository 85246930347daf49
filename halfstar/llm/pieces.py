"""SentencePiece encoding via a lookup table of the corpus's distinct words, plus decoding.

SentencePiece replaces spaces with boundary markers. If no piece contains a marker after another character, no piece
can span a word boundary, so a text's token ids are the concatenation of its words' ids. Encoding is then a join:

1. Dictionary-encode each block of texts into distinct words and per-text layouts (arrays of dictionary indices, or slots).
2. Sort the (block, slot, word) rows by word and tokenize each distinct word in the corpus once.
3. Join the token ids back to their blocks and assemble them in text order.

A frequent word is shuffled once per block rather than once per occurrence, so there is no hot key. Layouts are
not shuffled for the join.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from halfstar.llm.batches import slice_batches, to_utf8_buffer
from halfstar.llm.tables import sanitize_text
from halfstar.operators.skew import shuffle_partitions
from halfstar.operators.stacking import union_all
from halfstar.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from halfstar.sources.scratch import materialize, new_scratch_path, short_lived_shuffles

WORD_BOUNDARY_MARKER = "\u2581"
BLOCK_BYTES = 32 << 20

_WORDS_PER_BATCH = 1 << 16

# Stride between a task's block numbers: a prime larger than any task count, so numbers never collide.
_BLOCK_STRIDE = 16_777_259

# Each block's words and layouts are serialized as compressed Parquet, several times smaller than Spark arrays.
_PACKED_SCHEMA = "block BIGINT, kind STRING, packed BINARY"
_PARQUET_ENCODINGS = {
    "word": "DELTA_BYTE_ARRAY",
    "slots.list.element": "BYTE_STREAM_SPLIT",
}

_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class PieceTokenizer:
    """Tokenizer backed by a trained SentencePiece model, which is read on the driver and serialized with the tasks.

    Raises ValueError if the model has pieces that span words or does not add a marker before the first word.
    """

    def __init__(self, model_path: str) -> None:
        self._model = Path(model_path).read_bytes()
        processor = _load(self._model)
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in map(processor.id_to_piece, range(processor.vocab_size()))
        ):
            raise ValueError(f"{model_path} has pieces that reach across words")
        if not processor.normalize("a").startswith(WORD_BOUNDARY_MARKER):
            raise ValueError(f"{model_path} does not mark the first word of a text")
        self._begin, self._end = (
            [token_id] if token_id >= 0 else []
            for token_id in (processor.bos_id(), processor.eos_id())
        )
        self._id_type = "H" if processor.vocab_size() <= 1 << 16 else "i"

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's id and token `ids`, matching SentencePiece's encoding of the full text without sampling.

        The model's BOS and EOS ids are included; a null or empty text yields only those. Row ids are passed
        through and may be null or duplicated. Other columns are dropped, and empty input yields empty output.
        A block holds up to `block_bytes` of text plus one more text, which is never split regardless of length.
        """
        return self._join(
            docs,
            id_col,
            text_col,
            block_bytes,
            lambda batches: batches,
            "ids ARRAY<INT>",
        )

    def round_trip(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Like `encode`, but also return the SHA-256 of the ids (32-bit little-endian) and the `decoded` text.

        Both are computed in the UDF that assembles the ids, which avoids a transfer to a second Python worker.
        """
        output_fields = "ids ARRAY<INT>, ids_sha256 STRING, decoded STRING"
        return self._join(
            docs,
            id_col,
            text_col,
            block_bytes,
            partial(_append_decoded_columns, self._model),
            output_fields,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Returns null for null input."""
        model = self._model

        def decoded(id_lists: pa.Array) -> pa.Array:
            return _decode(_load(model), id_lists)

        return F.arrow_udf(decoded, "string")(ids)

    def _join(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        block_bytes: int,
        postprocess: _BatchTransform,
        output_fields: str,
    ) -> DataFrame:
        spark = docs.sparkSession
        buckets = min(shuffle_partitions(spark), MAX_BUCKETS)
        path = new_scratch_path(spark, "blocks")
        texts_df = docs.select(
            F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        indexed_df = texts_df.mapInArrow(
            partial(_index_blocks, self._model, block_bytes), _PACKED_SCHEMA
        )

        # Materialize because a retried task may produce different block boundaries; bucket to avoid reshuffling layouts.
        write_bucketed(
            indexed_df.withColumn("block", _balanced_block_key(buckets)),
            path,
            ["block"],
            buckets,
        )
        blocks_df = read_bucketed(spark, path, _PACKED_SCHEMA, ["block"], buckets)
        words_df = blocks_df.filter("kind = 'words'").mapInArrow(
            _unpack_word_rows, "block BIGINT, slot INT, word BINARY"
        )
        word_ids_df = union_all(self._segment(words_df, shard) for shard in (0, 1))
        # Pack slot and ids into one field to shrink the row. The slot prefix is big-endian, so the field sorts by slot.
        word_ids_df = word_ids_df.selectExpr(
            "block", "concat(unhex(lpad(hex(slot), 8, '0')), ids) AS slot_and_ids"
        )
        assemble_ids = partial(
            _assemble_token_ids, self._id_type, [self._begin, self._end]
        )

        def assemble_block(layouts: pa.Table, answered: pa.Table) -> pa.Table:
            return pa.Table.from_batches(postprocess(assemble_ids(layouts, answered)))

        cogrouped = (
            blocks_df.filter("kind = 'layout'")
            .groupBy("block")
            .cogroup(word_ids_df.groupBy("block"))
        )
        encoded_df = cogrouped.applyInArrow(
            assemble_block,
            f"id {texts_df.schema['id'].dataType.simpleString()}, {output_fields}",
        )
        return encoded_df.withColumnRenamed("id", id_col)

    def _segment(self, words: DataFrame, shard: int) -> DataFrame:
        """Materialize the token `ids` per block and slot for one of two hash shards, to limit peak shuffle space."""
        sorted_df = (
            words.filter(f"pmod(xxhash64(word), 2) = {shard}")
            .repartition("word")
            .sortWithinPartitions("word")
        )
        encode_words = partial(_encode_sorted_words, self._model, self._id_type)
        with short_lived_shuffles(words.sparkSession):
            return materialize(
                sorted_df.mapInArrow(
                    encode_words, "block BIGINT, slot INT, ids BINARY"
                ),
                compression="zstd",
            )


def _balanced_block_key(buckets: int) -> Column:
    """Map each `block` number to a unique key, chosen so that Spark's hash assigns blocks to buckets round-robin."""
    candidates_sql = f"sequence(block * {8 * buckets}, (block + 1) * {8 * buckets} - 1)"
    matching_sql = f"filter({candidates_sql}, name -> pmod(hash(name), {buckets}) = block % {buckets})"
    return F.expr(f"coalesce(get({matching_sql}, 0), block * {8 * buckets})")


def _load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def split_marked_words(normalized_texts: pa.Array) -> pa.ListArray:
    """Split each text before every boundary marker that follows a non-marker, keeping consecutive markers together."""
    data, text_offsets = to_utf8_buffer(normalized_texts)
    first_byte, second_byte, third_byte = marker = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(marker)] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _index_blocks(
    model: bytes, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_numbers = count(TaskContext.get().partitionId(), _BLOCK_STRIDE)
    for number, block in zip(
        block_numbers, _blocks(_load(model), block_bytes, batches)
    ):
        yield from _index_block(number, block)
        block.clear()
        # Python workers are reused across tasks, so release the block's memory for other processes to use.
        pa.default_memory_pool().release_unused()


def _blocks(
    processor: SentencePieceProcessor,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield each text's `id` and normalized `words`, grouped into blocks of about `block_bytes` of input."""
    block, size_bytes = [], 0
    for batch in slice_batches(batches):
        normalized = pa.array(
            [processor.normalize(text) for text in batch["text"].to_pylist()],
            pa.large_string(),
        )
        block.append(
            pa.record_batch(
                {
                    "id": batch["id"].take(np.arange(len(batch))),
                    "words": split_marked_words(normalized),
                }
            )
        )
        size_bytes += batch.nbytes
        if size_bytes >= block_bytes:
            yield block
            block, size_bytes = [], 0
    if block:
        yield block


def _index_block(number: int, block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a block into `layout` rows (each text's slots) and a `words` row (the words in slot order)."""
    pa.default_memory_pool().release_unused()
    dict_encoded = (
        pa.chunked_array([batch["words"].values for batch in block])
        .dictionary_encode()
        .combine_chunks()
    )
    codes = dict_encoded.indices.to_numpy()

    # Give frequent words low slots and similar words adjacent slots so that both layouts and words compress well.
    word_counts = pa.table({"n": np.bincount(codes), "word": dict_encoded.dictionary})
    order = pc.sort_indices(
        word_counts, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    words = dict_encoded.dictionary.take(order)
    code_to_slot = np.argsort(order).astype(np.int32)

    for batch, batch_codes in zip(
        block,
        np.split(codes, np.cumsum([len(batch["words"].values) for batch in block])),
    ):
        slots = pa.ListArray.from_arrays(
            batch["words"].offsets, code_to_slot[batch_codes]
        )
        yield _pack_row(number, "layout", pa.table({"id": batch["id"], "slots": slots}))
    # Strip the leading marker from every word; SentencePiece adds it back during encoding.
    yield _pack_row(
        number,
        "words",
        pa.table(
            {
                "word": pc.binary_replace_slice(
                    words, 0, len(WORD_BOUNDARY_MARKER.encode()), b""
                )
            }
        ),
    )


def _unpack_word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        words = _unpack(row["packed"])["word"]
        slots = np.arange(len(words), dtype=np.int32)
        word_table = pa.table(
            {"block": np.full(len(words), row["block"]), "slot": slots, "word": words}
        )
        yield from word_table.to_batches(_WORDS_PER_BATCH)


def _encode_sorted_words(
    model: bytes, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `word` with its token `ids`. Input is sorted, so only the last word is cached across batches."""
    processor, last_word_cache = _load(model), {}
    marker_only_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]
    for batch in batches:
        dict_encoded = batch["word"].dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = [last_word_cache[words[0]]] if words[0] in last_word_cache else []
        if new_words := words[len(packed_ids) :]:
            id_lists = processor.encode(new_words, num_threads=1)
            packed_ids += (
                array(id_type, ids or marker_only_ids).tobytes() for ids in id_lists
            )
        last_word_cache = {words[-1]: packed_ids[-1]}
        yield batch.drop_columns("word").append_column(
            "ids", pa.array(packed_ids).take(dict_encoded.indices)
        )


def _assemble_token_ids(
    id_type: str, ends: list[list[int]], layouts: pa.Table, answered: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Concatenate the token ids of each text's slots in one block, wrapped in the BOS and EOS ids given by `ends`."""
    ids_by_slot = pa.concat_arrays(
        [_gather_ids_by_slot(id_type, answered), pa.array(ends, pa.list_(pa.int32()))]
    )
    pa.default_memory_pool().release_unused()
    bos_eos_slots = [len(ids_by_slot) - 2, len(ids_by_slot) - 1]
    for layout in (_unpack(packed.as_py()) for packed in layouts["packed"]):
        slots = layout["slots"].combine_chunks()
        offsets = slots.offsets.to_numpy()
        word_ids = ids_by_slot.take(
            np.insert(
                slots.values.to_numpy(),
                np.repeat(offsets, 2)[1:-1],
                np.tile(bos_eos_slots, len(slots)),
            )
        )
        ids = pa.ListArray.from_arrays(
            word_ids.offsets.take(offsets + 2 * np.arange(len(offsets))),
            word_ids.values,
        )
        yield pa.record_batch({"id": layout["id"].combine_chunks(), "ids": ids})


def _gather_ids_by_slot(id_type: str, answered: pa.Table) -> pa.ListArray:
    sorted_by_slot = answered["slot_and_ids"].combine_chunks().sort()
    data, offsets = to_utf8_buffer(
        pc.binary_replace_slice(sorted_by_slot, 0, np.int32().nbytes, b"")
    )
    return pa.ListArray.from_arrays(
        offsets // np.dtype(id_type).itemsize, data.view(id_type).astype(np.int32)
    )


def _append_decoded_columns(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = _load(model)
    for batch in batches:
        digests = pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch["ids"]
            ]
        )
        yield batch.append_column("ids_sha256", digests).append_column(
            "decoded", _decode(processor, batch["ids"])
        )


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    texts = [
        processor.decode(ids.values.to_numpy().tolist()) or "" if ids.is_valid else None
        for ids in id_lists
    ]
    return pa.array(texts, pa.string())


def _pack_row(block: int, kind: str, table: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=_PARQUET_ENCODINGS,
        write_statistics=False,
    )
    return pa.record_batch(
        {"block": [block], "kind": [kind], "packed": [sink.getvalue().to_pybytes()]}
    )


def _unpack(packed: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)
