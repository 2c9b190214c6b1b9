"""Test repeated span removal against a brute-force reference that tracks every sentence run and word window."""

import random
import re
from itertools import compress

import pytest

from earshot.llm import corpus, queries, sentence_spans
from earshot.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import to_multiset, settings

PASSAGE = generate_prose(77, 70, prefix="p") + "."


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_sentences(text):
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append([])
        for word in split_words(line):
            sentences[-1].append(word)
            if re.search(r"[.!?][\"')\]]?$", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def brute_force_kept_words(rows, rule):
    """Return the words retained per document, checking sentence runs up to twice the maximum length needed."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        sentences, removed_indices = split_sentences(text), set()
        for start in range(len(sentences)):
            span = ()
            for stop in range(
                start + 1, min(len(sentences), start + 2 * rule.long_words) + 1
            ):
                span += (tuple(sentences[stop - 1]),)
                words = sum(map(len, span))
                if words >= rule.long_words or (
                    words >= rule.min_words and len(span) >= rule.sentences
                ):
                    removed_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        words = split_words(text)
        window_size = rule.passage_words
        keep_mask = [
            i not in removed_indices
            for i, sentence in enumerate(sentences)
            for _ in sentence
        ]
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                keep_mask[start : start + window_size] = [False] * window_size
            seen.add(window)
        words_by_doc[doc_id] = list(compress(words, keep_mask))
    return words_by_doc


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 9), SpanRule(4, 12, 15)])
def test_matches_brute_force_on_shuffled_sentences(scattered, rule):
    rng = random.Random(0)
    sentence_pool = [
        " ".join(f"s{sentence_idx}w{word_idx}" for word_idx in range(length)) + "."
        for sentence_idx, length in enumerate([1, 2, 5, 9, 14, 31])
    ]
    rows = [
        (
            doc_id,
            "".join(
                sentence + rng.choice([" ", "\n", "  "])
                for sentence in rng.choices(sentence_pool, k=doc_id % 15)
            ),
        )
        for doc_id in range(80)
    ]
    cleaned = remove_repeated_spans(make_corpus_df(scattered, rows), rule).collect()
    assert {
        row.doc_id: split_words(row.text) for row in cleaned
    } == brute_force_kept_words(rows, rule)


@pytest.mark.parametrize("stops", [(), (20, 40), (17, 22, 27, 32)])
def test_removes_long_passage_regardless_of_sentence_boundaries(spark, stops):
    words = [f"w{i}" + "." * (i in stops) for i in range(51)]
    passage = " ".join(words)
    short_passage = " ".join(words[:50])
    rows = [
        (1, f"One {passage} two."),
        (2, f"Thrée {passage} four."),
        (3, f"Five {short_passage} six."),
    ]
    cleaned = sorted(remove_repeated_spans(make_corpus_df(spark, rows)).collect())
    assert [row.text for row in cleaned] == [rows[0][1], "Thrée four.", rows[2][1]]
    assert (cleaned[1].n_removed_sentences, cleaned[1].n_removed_words) == (
        len(stops) + 1,
        51,
    )
    (byte_range,) = cleaned[1].removed_bytes
    assert rows[1][1].encode()[byte_range.start : byte_range.stop] == passage.encode()


@pytest.mark.parametrize("passage_words", [1, 7, 51])
def test_matches_brute_force_on_unpunctuated_excerpts(scattered, passage_words):
    rng = random.Random(0)
    rule = SpanRule(passage_words=passage_words)
    # Synthetic sources: plain words, plus word sequences that repeat with a short period.
    sources = [
        generate_prose(0, 900).replace(".", "").split(),
        ["a"] * 200,
        list("abc") * 70,
        list("abcdefghi") * 20,
    ]

    def sample_excerpt():
        (source,) = rng.choices(sources, [9, 1, 1, 1])
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randrange(30, 130)])

    rows = [
        (doc_id, " ".join(sample_excerpt() for _ in range(doc_id % 5)))
        for doc_id in range(80)
    ]
    cleaned = remove_repeated_spans(make_corpus_df(scattered, rows), rule).collect()
    assert {
        row.doc_id: split_words(row.text) for row in cleaned
    } == brute_force_kept_words(rows, rule)


@pytest.mark.parametrize("witness_share", [0.3, 1])
def test_witness_sampling_does_not_change_results(spark, witness_share):
    rng = random.Random(1)
    rule = SpanRule(2, 6, 12, 12)
    source = generate_prose(0, 400).split()
    starts = [rng.randrange(len(source)) for _ in range(60)]
    rows = [
        (doc_id, " ".join(source[start : start + rng.randrange(60)]))
        for doc_id, start in enumerate(starts)
    ]
    cleaned = remove_repeated_spans(
        make_corpus_df(spark, rows), rule, witness_share
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in cleaned
    } == brute_force_kept_words(rows, rule)


def test_witness_sampling_prevents_skew_from_passage_in_every_batch(spark, monkeypatch):
    captured_dfs = []
    with_seen = sentence_spans._with_seen
    monkeypatch.setattr(
        sentence_spans,
        "_with_seen",
        lambda df: captured_dfs.append(df) or with_seen(df),
    )
    text_expr = f"concat('a', id, ' {PASSAGE} b', id) AS text"
    docs_df = spark.range(300, numPartitions=3).selectExpr(
        "299 - id AS doc_id", text_expr
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        cleaned_df = remove_repeated_spans(docs_df, witness_share=0.2)
        assert [
            row.doc_id for row in cleaned_df.where("n_removed_words != 70").collect()
        ] == [0]
        for spans_df in captured_dfs:
            assert spans_df.groupBy("high", "low").count().where("count > 30").isEmpty()

        captured_dfs.clear()
        remove_repeated_spans(docs_df, witness_share=0)
        assert (
            not captured_dfs[-1]
            .groupBy("high", "low")
            .count()
            .where("count > 100")
            .isEmpty()
        )


def test_report_matches_brute_force(spark, sample):
    rows = read_sample_documents(sample)
    cleaned = queries.texts_without_repeats(spark, sample).collect()
    assert {
        row.doc_id: split_words(row.text) for row in cleaned
    } == brute_force_kept_words(rows, SpanRule())
    original_texts = dict(rows)
    for row in cleaned:
        assert row.n_removed_words == len(
            split_words(original_texts[row.doc_id])
        ) - len(split_words(row.text))
        assert row.n_removed_sentences or row.text == original_texts[row.doc_id]


def test_keeps_first_occurrence_and_trims_leftover_whitespace(spark):
    rows = [
        (1, f"First. {PASSAGE} Last."),
        (2, f"Étude.\n{PASSAGE} After."),
        (3, f"Before. {PASSAGE}  Later.\n"),
        (4, PASSAGE),
        (5, "Yes. No. Maybe. Yes. No. Maybe."),
    ]
    cleaned = sorted(remove_repeated_spans(make_corpus_df(spark, rows)).collect())
    assert [row.text for row in cleaned] == [
        rows[0][1],
        "Étude.\nAfter.",
        "Before. Later.\n",
        "",
        rows[4][1],
    ]
    (byte_range,) = cleaned[1].removed_bytes
    assert rows[1][1].encode()[byte_range.start : byte_range.stop] == PASSAGE.encode()


@pytest.mark.parametrize("witness_share", [sentence_spans.WITNESS_SAMPLE_FRACTION, 1])
def test_edge_case_rows_keep_text_unless_duplicated(spark, witness_share):
    duplicates = [(None, generate_prose(1, 60)), (2**63 - 1, generate_prose(5, 40))]
    expected = [
        (doc_id, "" if (doc_id, text) in duplicates else text or "")
        for doc_id, text in make_edge_case_documents()
    ]
    cleaned_df = remove_repeated_spans(
        make_corpus_df(spark, make_edge_case_documents()), witness_share=witness_share
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a")]])
def test_removes_nothing_from_empty_or_minimal_input(spark, rows):
    assert remove_repeated_spans(make_corpus_df(spark, rows)).where(
        "n_removed_words = 0"
    ).count() == len(rows)


@pytest.mark.parametrize("text", [None, " ", "a"])
def test_sample_without_spans_has_no_witnesses(spark, text):
    texts_df = corpus.select_texts(make_corpus_df(spark, [(1, text)]))
    assert len(sentence_spans._find_witnesses(texts_df, SpanRule(), 1).high) == 0
