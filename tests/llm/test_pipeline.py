"""Tests that each corpus pipeline stage drops exactly the documents it targets."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from earshot.llm.bloom import FILTER_WORDS_CONF, BloomFilter
from earshot.llm.queries import PACKING_TOKENIZER
from earshot.operators.frames import from_rows
from earshot.session import materialize
from tests.llm.corpora import (
    make_corpus_df,
    ascii_lower,
    make_edge_case_documents,
    generate_prose,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import to_multiset

QUESTION = generate_prose(999, 40, prefix="q")
CLEAN_DOCS = [
    (number, generate_prose(number, 900 if number == 1 else 150))
    for number in range(1, 90)
]
# Synthetic low-quality documents, an exact duplicate, a near duplicate and a document that quotes the benchmark.
JUNK_DOCS = [
    (number, generate_prose(number, 150).upper().replace(" ", "!! "))
    for number in range(100, 130)
]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (200, CLEAN_DOCS[4][1].capitalize()),
    (201, CLEAN_DOCS[0][1] + " ka"),
    (202, f"{generate_prose(202, 150)} {QUESTION}"),
]


def write_tables(spark, corpus_dir, rows):
    make_corpus_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + JUNK_DOCS]
    from_rows(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    from_rows(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def unpack_documents(sequences_df):
    """Reassemble packed sequences into one (doc_id, token ids) pair per document."""
    pieces_by_doc = defaultdict(dict)
    for row in sequences_df.collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(row.lengths) <= 2048
        chunks = np.split(ids, np.cumsum(row.lengths)[:-1])
        for doc_id, piece_index, chunk in zip(
            row.doc_ids, row.pieces, chunks, strict=True
        ):
            pieces_by_doc[doc_id][piece_index] = chunk.tolist()
    return [
        (doc_id, sum((pieces[piece_index] for piece_index in range(len(pieces))), []))
        for doc_id, pieces in pieces_by_doc.items()
    ]


def test_stages_drop_targeted_documents_and_tokenize_the_rest(spark, tmp_path):
    corpus_dir = write_tables(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + DUPLICATE_AND_CONTAMINATED_DOCS
    )
    docs_df, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == make_corpus_df(spark, []).dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in filtered_df.collect()}
        )
        docs_df = filtered_df
    assert dropped_ids == [set(dict(JUNK_DOCS)), {5}, {201}, {202}]

    docs_df = docs_df.union(make_corpus_df(spark, [(300, generate_prose(300, 3000))]))
    doc_ids, texts = zip(*docs_df.select("doc_id", "text").collect(), strict=True)
    expected = zip(
        doc_ids,
        ([*ids, 0] for ids in reference_token_ids(PACKING_TOKENIZER, texts)),
        strict=True,
    )
    assert to_multiset(
        unpack_documents(pack(spark, docs_df, corpus_dir))
    ) == to_multiset(expected)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    """No edge-case row has a label or quotes the benchmark, so only duplicates are dropped."""
    rows = make_edge_case_documents()
    corpus_dir = write_tables(spark, tmp_path, [])
    docs_df = make_corpus_df(spark, rows)
    spark.conf.set(FILTER_WORDS_CONF, "2")
    try:
        assert BloomFilter.of_keys(docs_df, "text").size == 2
        *filter_outputs, sequences = (
            stage(spark, docs_df, corpus_dir).collect()
            for _, stage in corpus_pipeline.STAGES
        )
    finally:
        spark.conf.unset(FILTER_WORDS_CONF)
    assert all(set(row[2:]) == {"extra"} for output in filter_outputs for row in output)
    quality_filtered, exact_deduped, near_deduped, decontaminated = (
        to_multiset(row[:2] for row in output) for output in filter_outputs
    )

    assert quality_filtered == decontaminated == to_multiset(rows)
    sorted_by_id = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    assert exact_deduped == to_multiset(
        {ascii_lower(text): (doc_id, text) for doc_id, text in sorted_by_id}.values()
    )
    near_duplicate_ids = [9001, 9002, 9004, 2**63 - 1, None, None]
    assert to_multiset(
        [doc_id] for doc_id, _ in (to_multiset(rows) - near_deduped).elements()
    ) == to_multiset([doc_id] for doc_id in near_duplicate_ids)
    token_counts = [
        len(ids) + 1
        for ids in reference_token_ids(
            PACKING_TOKENIZER, [text or "" for _, text in rows]
        )
    ]
    assert sum(len(row.ids) for row in sequences) == 4 * sum(token_counts)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_runs_on_empty_and_edge_case_tables(spark, tmp_path, rows):
    sequences = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows)
    ).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} <= {
        doc_id for doc_id, _ in rows
    }
    assert bool(sequences) == bool(rows)
