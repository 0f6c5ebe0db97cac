"""Test token files against the reference tokenizer, and Stream VByte encoding against its spec."""

import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bindery.llm import stream_vbyte
from bindery.llm.queries import token_checksums
from bindery.llm.stages import TOKENIZER, resolve_tokenizer_path
from bindery.llm.token_files import read_token_files, write_token_files
from bindery.llm.tokenizing import TextEncoder
from tests.comparing import assert_rows_equal
from tests.faults import fail_first_write_attempts
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, stored


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(TOKENIZER))


def test_encodes_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes() == bytes.fromhex("01 0001 000001 ffffffff ff 00 00 00")


@settings(max_examples=200)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


@settings(max_examples=500)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x3FF) | st.sampled_from(" .,'!sSé")))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(["", *texts], pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])[1:]] == list(
        map(ids_of, texts)
    )


def test_checksums_match_reference_tokenizer(spark, corpus_dir, ids_of):
    expected, start = [], 0
    for doc_id, row in sorted(stored(corpus_dir).items()):
        ids = [*ids_of(row["text"]), 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(token_checksums(spark, corpus_dir), expected)


def test_custom_tokenizer_round_trips_with_duplicate_rows_and_task_retries(
    spark, documents, tmp_path
):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "my tokens")
    end_id = 70_000
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *[(99, "  again ")] * 30]
    with fail_first_write_attempts():
        corpus = documents(*((*row, None, None) for row in rows))
        write_token_files(corpus, output_dir, tokenizer_path, end_id=end_id)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, end_id]) for doc_id, text in rows
    ]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == expected
    assert len({row.file for row in actual if row.doc_id == 99}) > 1

    counts = Counter(token for _, ids in expected for token in ids)
    ranks = (
        spark.read.parquet(f"{output_dir}/ranks")
        .filter("count > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row.token_id for row in ranks] == sorted(
        counts, key=lambda t: (-counts[t], t)
    )


def test_rejects_existing_output_dir_and_truncated_file(spark, texts, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        texts(generate_text(50, 1)),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        end_id=1,
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            texts("other"), output_dir, resolve_tokenizer_path(TOKENIZER), end_id=1
        )
    # The file is truncated on purpose.
    Path(output_dir, "tokens-00000.svb").write_bytes(b"")
    with pytest.raises(Exception, match="that the manifest lists"):
        read_token_files(spark, output_dir).collect()
