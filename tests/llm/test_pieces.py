"""Tests that encoding via the word lookup table, and decoding, match the SentencePiece library exactly."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from halfstar.llm import pieces
from halfstar.llm.pieces import PieceTokenizer, split_marked_words
from halfstar.llm.queries import PIECE_MODEL, piece_round_trip
from halfstar.llm.tables import read_corpus
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_with_shuffle_loss,
)
from tests.support import assert_same_rows, shuffle_bytes_written


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def encode_text(processor, text):
    return processor.encode(text or "", add_bos=True, add_eos=True)


def test_consecutive_space_markers_attach_to_following_word():
    texts = pa.array(["▁a▁▁b\nc▁", "▁▁", "", "▁é"])
    words = [
        [word.decode() for word in text]
        for text in split_marked_words(texts).to_pylist()
    ]
    assert words == [["▁a", "▁▁b\nc", "▁"], ["▁▁"], [], ["▁é"]]


@pytest.mark.parametrize("block_bytes", [1, 1 << 25])
def test_encode_and_decode_match_sentencepiece_on_edge_case_and_long_texts(
    spark, model_path, library, block_bytes
):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("  ▁\nab<s>é日😀", k=rng.randrange(40))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 70,
        "x" * 30_000,
        (generate_text(1, 2000) + " ") * 200,
        generate_text(2, 50),
    ]
    tokenizer = PieceTokenizer(model_path)
    encoded_df = tokenizer.encode(
        create_documents_df(spark, texts), block_bytes=block_bytes
    )
    expected = [
        (doc_id, ids := encode_text(library, text), library.decode(ids))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            map(tuple, encoded_df.withColumn("text", tokenizer.decode("ids")).collect())
        )
        == expected
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(
    spark, model_path, library
):
    rows = [
        (None, "a b", "x", 1),
        ("k", "c", "x", 1),
        ("k", "c", "x", 1),
        ("k", None, None, None),
    ]
    docs = create_small_table(
        spark, rows, "key STRING, body STRING, ids STRING, id INT"
    )
    encoded_df = PieceTokenizer(model_path).encode(docs, "key", "body")
    assert_same_rows(
        encoded_df, [(key, encode_text(library, body)) for key, body, _, _ in rows]
    )


def test_handles_empty_input_and_null_or_empty_values(spark, model_path):
    tokenizer = PieceTokenizer(model_path)
    assert tokenizer.encode(create_documents_df(spark, [])).count() == 0
    assert_same_rows(
        tokenizer.encode(create_documents_df(spark, [None, ""])),
        [(0, [1, 2]), (1, [1, 2])],
    )
    ids_df = create_small_table(spark, [(None,), ([],)], "ids ARRAY<INT>")
    assert_same_rows(ids_df.select(tokenizer.decode("ids")), [(None,), ("",)])


def test_report_digests_match_sentencepiece_after_shuffle_loss(
    large, tiny_dir, library
):
    expected = []
    for row in read_corpus(large, tiny_dir).collect():
        ids = encode_text(library, row.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                hashlib.sha256(packed).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
    assert_same_rows(
        collect_with_shuffle_loss(piece_round_trip(large, tiny_dir)), expected
    )


def test_word_repeated_across_batches_is_encoded_once(monkeypatch, library):
    encoded_words = []
    original_encode = library.encode
    monkeypatch.setattr(
        library,
        "encode",
        lambda words, **kwargs: encoded_words.extend(words)
        or original_encode(words, **kwargs),
    )
    monkeypatch.setattr(pieces, "_load", lambda model: library)
    words = [b"a", b"a", b"bc", b"bc", b"bc", b"bc", b"bc", b"d"]
    result = pa.Table.from_batches(
        pieces._encode_sorted_words(b"", "i", pa.table({"word": words}).to_batches(3))
    )
    assert encoded_words == [b"a", b"bc", b"d"]
    assert [
        memoryview(ids).cast("i").tolist() for ids in result["ids"].to_pylist()
    ] == original_encode(words)


def test_shuffle_size_is_stable_with_100x_more_partitions(
    spark, medium_dir, model_path
):
    def measure_shuffle_bytes(num_partitions):
        session = spark.newSession()
        bytes_before = shuffle_bytes_written(spark)
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        PieceTokenizer(model_path).encode(read_corpus(session, medium_dir)).count()
        return shuffle_bytes_written(spark) - bytes_before

    assert measure_shuffle_bytes(500) < 1.5 * measure_shuffle_bytes(5)
