import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from docketry.llm.queries import PACKING_TOKENIZER, read_table
from tests.llm.support import EDGE_CASE_TEXTS, shingle_set, with_conflicting_columns
from tests.support import Stopped, make_df, stopping


def test_each_stage_processes_previous_stage_output(
    spark, sample, tmp_path, monkeypatch
):
    edge_cases = make_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id and doc_id + 10**6, text) for doc_id, text in EDGE_CASE_TEXTS],
    )
    documents = with_conflicting_columns(
        read_table(spark, sample, "documents").unionByName(
            edge_cases, allowMissingColumns=True
        )
    )
    documents = documents.withColumn(
        "source", expr("IF(doc_id % 3 = 0, 'hot', source)")
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = read_table(spark, sample, "labels")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    original_materialize = corpus_pipeline.materialize
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(original_materialize(df)) or stage_outputs[-1],
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert all(df.dtypes == documents.dtypes for df in stage_outputs[:-1])
    texts_by_stage = [
        dict(df.select("doc_id", "text").collect())
        for df in [documents, *stage_outputs[:-1]]
    ]
    assert all(
        current.items() < previous.items()
        for previous, current in pairwise(texts_by_stage)
    )
    _, non_toxic, exact_deduped, near_deduped, mixed = texts_by_stage

    for label, (min_retention, max_retention) in {0: (0.99, 1), 1: (0, 0.15)}.items():
        doc_ids = [row.doc_id for row in labels.filter(f"toxic = {label}").collect()]
        assert (
            min_retention
            <= sum(doc_id in non_toxic for doc_id in doc_ids) / len(doc_ids)
            <= max_retention
        )
    normalized_texts = {
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in non_toxic.items()
        if doc_id is not None
    }
    assert len(exact_deduped) == len(normalized_texts)
    shingle_sets = [
        shingles for shingles in map(shingle_set, near_deduped.values()) if shingles
    ]
    assert all(
        9 * len(left & right) < 4 * (len(left) + len(right))
        for left, right in combinations(shingle_sets, 2)
    )
    assert {piece.doc_id for piece in pieces.collect()} == set(mixed)


def test_interrupted_run_resumes_and_packs_retained_documents(
    spark, data_root, tokenizers, tmp_path
):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    with stopping(
        corpus_pipeline, "drop_near_duplicates", lambda *_: True
    ), pytest.raises(Stopped):
        corpus_pipeline.publish(spark, input_dir, output_dir)
    assert {path.name for path in tmp_path.iterdir()} == {"toxicity", "exact_dedup"}
    with stopping(corpus_pipeline, "toxicity_model", lambda *_: True):
        sequences = corpus_pipeline.publish(spark, input_dir, output_dir).collect()

    pieces = {
        (piece.doc_id, piece.start): np.frombuffer(
            sequence.ids, "<u4", piece.length, 4 * piece.offset
        ).tolist()
        for sequence in sequences
        for piece in sequence.pieces
    }
    tokens_by_doc = {}
    for (doc_id, _), token_ids in sorted(pieces.items()):
        tokens_by_doc.setdefault(doc_id, []).extend(token_ids)
    encode = Tokenizer.from_file(str(tokenizers / PACKING_TOKENIZER)).encode
    mixed_rows = spark.read.parquet(f"{output_dir}/mixing").collect()
    assert mixed_rows and tokens_by_doc == {
        row.doc_id: [*encode(row.text, add_special_tokens=False).ids, 2]
        for row in mixed_rows
    }


def test_empty_tables_pass_through_every_stage(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
