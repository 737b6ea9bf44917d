"""Test encoding, packing and token files against reference tokenization of the full texts."""

import json
import random
import shutil
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from docketry.llm import tokenizing
from docketry.llm.packing import first_fit, pack_documents
from docketry.llm.queries import (
    FILE_TOKENIZER,
    PACKING_TOKENIZER,
    packed_documents,
    read_table,
    token_file_contents,
)
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.tokenizing import Encoder, read_tokenizer_json
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import assert_rows_equal, get_executed_plan
from tests.support import settings as spark_settings

# Synthetic fragments that exercise edge cases in the tokenizers' regex patterns.
FRAGMENTS = [
    *" .,'\n\t\r!1é\u0301\u00a0\u0085\u2003\u3000\u1680\x1c—ΣİK日😀",
    "  ",
    "the",
    "s",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("prefix_space", [False, True])
@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizers, monkeypatch, name, prefix_space
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 50_000)
    tokenizer_config = json.loads(read_tokenizer_json(tokenizers / name))
    if prefix_space:
        tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": " "}
    encoder = Encoder(json.dumps(tokenizer_config))
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    rng = random.Random(1)
    for _ in range(8):
        texts = [
            "".join(rng.choices(FRAGMENTS + [" "] * 8, k=rng.randrange(20)))
            for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts), 2)
        expected = [
            [*encoding.ids, 2]
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10)))
def test_first_fit_selects_first_bin_with_enough_capacity(lengths):
    bin_sizes = [0] * len(lengths)
    for length, bin_index, offset in zip(lengths, *first_fit(lengths, 10), strict=True):
        assert (bin_index, offset) == next(
            (i, size) for i, size in enumerate(bin_sizes) if size + length <= 10
        )
        bin_sizes[bin_index] += length


def test_packed_sample_contains_each_token_once_with_little_padding(
    spark, sample, tokenizers
):
    doc_ids, texts = zip(
        *read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = dict(
        zip(doc_ids, reference_token_ids(tokenizers / PACKING_TOKENIZER, texts))
    )
    pieces = packed_documents(spark, sample).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) == 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, tokenizers):
    tokenizer_file = tokenizers / PACKING_TOKENIZER
    documents = make_corpus(spark, EDGE_CASE_TEXTS)
    sequences = pack_documents(
        documents, tokenizer_file, 1000, pad_id=9, group_bytes=500_000
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    repartitioned_result = pack_documents(
        documents.repartition(5), tokenizer_file, 1000, pad_id=9, group_bytes=500_000
    )
    assert sorted(repartitioned_result.collect()) == sorted(sequences)

    actual = []
    for sequence in sequences:
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [9] * (1000 - num_tokens)
        )
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    doc_ids, texts = zip(*EDGE_CASE_TEXTS)
    tokenized_docs = zip(doc_ids, reference_token_ids(tokenizer_file, texts))
    expected = [
        (doc_id, start, ids[start : start + 1000])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 1000)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_preserves_duplicate_rows(spark, tokenizers):
    documents = spark.range(30_000).selectExpr("1 AS doc_id", "'again' AS text")
    sequences = pack_documents(
        documents, tokenizers / PACKING_TOKENIZER, group_bytes=50_000
    )
    totals = sequences.selectExpr(
        "sum(size(pieces))", "sum(n_tokens)", "count(DISTINCT sequence_id) = count(*)"
    )
    assert totals.first() == (30_000, 60_000, True)


def test_sample_token_files_round_trip(spark, sample, tokenizers):
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, sample, "documents").select("doc_id", "text").collect()
        )
    )
    ids = reference_token_ids(tokenizers / FILE_TOKENIZER, texts)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_rows_equal(token_file_contents(spark, sample), expected)


def test_token_files_are_sorted_indexed_orc_readable_by_pyarrow(
    spark, tokenizers, tmp_path
):
    rows = EDGE_CASE_TEXTS + [
        (doc_id, f"text {doc_id} " * 20) for doc_id in range(9000, 10, -1)
    ]
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_corpus(spark, rows),
        tokenizers / FILE_TOKENIZER,
        str(output_dir),
        stripe_bytes=50_000,
    )
    doc_ids, texts = zip(*sorted(rows, key=lambda row: (row[0] is not None, row[0])))
    ids = reference_token_ids(tokenizers / FILE_TOKENIZER, texts)

    files = [orc.ORCFile(path) for path in sorted(output_dir.glob("*.orc"))]
    arrow_table = pa.concat_tables(file.read() for file in files)
    assert (arrow_table["doc_id"].to_pylist(), arrow_table["ids"].to_pylist()) == (
        list(doc_ids),
        ids,
    )
    assert (
        sum(file.nstripes for file in files) > len(files)
        and files[0].row_index_stride == 1000
    )

    tokens = read_token_files(spark, str(output_dir))
    assert_rows_equal(
        tokens.select("doc_id", "start"),
        zip(doc_ids, accumulate(map(len, ids), initial=0)),
    )
    assert "EqualTo(doc_id,77)" in get_executed_plan(tokens.filter("doc_id = 77"))
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, []), tokenizers / FILE_TOKENIZER, str(output_dir)
        )


def test_point_lookup_avoids_full_scan(spark, tokenizers, tmp_path):
    documents = spark.range(0, 80_000, 2).selectExpr("id AS doc_id", "'a' AS text")
    full_dir = tmp_path / "whole"
    partial_dir = tmp_path / "part"
    with spark_settings(spark, {"spark.sql.adaptive.enabled": False}):
        write_token_files(documents, tokenizers / FILE_TOKENIZER, str(full_dir))
        *excluded_files, _ = sorted(path.name for path in full_dir.glob("*.orc"))
        shutil.copytree(
            full_dir, partial_dir, ignore=shutil.ignore_patterns(*excluded_files)
        )
        tokens = read_token_files(spark, str(partial_dir))
        # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
        for doc_id, expected, max_rows_read in [
            (79_000, [(79_000,)], 1000),
            (79_001, [], 0),
        ]:
            result = tokens.filter(f"doc_id = {doc_id}").select("start")
            assert_rows_equal(result, expected)
            scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert (
                excluded_files
                and scan.metrics().apply("numOutputRows").value() <= max_rows_read
            )


def test_skewed_key_is_written_by_multiple_tasks(spark, tokenizers, tmp_path):
    documents = spark.range(8000, numPartitions=8).selectExpr(
        "id * (id % 2) AS doc_id", "'a' AS text"
    )
    output_dir = tmp_path / "tokens"
    with spark_settings(spark, {"spark.sql.adaptive.enabled": False}):
        write_token_files(documents, tokenizers / FILE_TOKENIZER, str(output_dir))
    assert max(orc.ORCFile(path).nrows for path in output_dir.glob("*.orc")) < 2400
    assert_rows_equal(
        read_token_files(spark, str(output_dir)).select("start"),
        zip(range(0, 16_000, 2)),
    )


def test_empty_input(spark, tokenizers, tmp_path):
    assert pack_documents(
        make_corpus(spark, []), tokenizers / PACKING_TOKENIZER
    ).isEmpty()
    write_token_files(
        make_corpus(spark, []), tokenizers / FILE_TOKENIZER, str(tmp_path / "tokens")
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
