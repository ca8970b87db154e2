"""End-to-end tests that run the predefined queries and the pipeline against a data directory."""

import shutil
import zlib
from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from feedlens.llm import queries
from tests.builders import make_arrow_table, collect_records, rows
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    generate_text,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA
    | {"lang": "string", "source": "string", "n_chars": "bigint"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def write_input_tables(path, **tables):
    for name, fields in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(fields, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def read_input_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return sorted(tuple(row.values()) for row in arrow_table.to_pylist())


def test_digests_match_reference_implementations(spark, small_data):
    documents = read_input_rows(small_data, "documents", "doc_id", "text")
    processor = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    doc_ids, texts = zip(*documents)

    def assert_returns(query, columns, expected):
        actual = rows(query(spark, small_data), "doc_id", *columns.split())
        assert actual == [(doc_id, *row) for doc_id, row in zip(doc_ids, expected)]

    def hash_list(items):
        return plain.sha256_hex(",".join(map(str, items)))

    expected_encoding = [
        (
            len(token_ids),
            hash_list(token_ids),
            plain.sha256_hex(processor.decode(token_ids)),
        )
        for token_ids in map(processor.encode, texts)
    ]
    assert_returns(
        queries.piece_round_trip,
        "n_tokens ids_sha256 decoded_sha256",
        expected_encoding,
    )
    expected_dedup = plain.remove_repeated_substrings(documents)
    expected_dedup = [
        (
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            plain.sha256_hex(remaining),
        )
        for removed_spans, remaining in expected_dedup
    ]
    assert_returns(
        queries.repeated_passages, "n_removed n_spans kept_sha256", expected_dedup
    )
    expected_contamination = plain.contamination(
        texts, read_input_rows(small_data, "benchmark", "item_id", "text")
    )
    expected_contamination = [
        (n_words, n_hit, len(item_ids), hash_list(item_ids), n_hit > 0)
        for n_words, n_hit, item_ids in expected_contamination
    ]
    assert_returns(
        queries.benchmark_contamination,
        "n_words n_hit n_items items_sha256 contaminated",
        expected_contamination,
    )
    pii_spans = [
        [":".join(map(str, span)) for span in plain.find_strict_pii_spans(text)]
        for text in texts
    ]
    expected_pii = [
        (str(doc_spans).count("ip:"), hash_list(doc_spans)) for doc_spans in pii_spans
    ]
    assert_returns(queries.personal_data, "n_ip base_sha256", expected_pii)


@pytest.mark.parametrize(
    "query, table, label, prediction, folds, fold, accuracy",
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 4, 2, 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 3, 1, 0.94),
        (queries.quality_scores, "labels", "quality", "predicted", 4, 2, 0.97),
    ],
)
def test_held_out_predictions_are_accurate_despite_corrupted_labels(
    spark, medium_data, tmp_path, query, table, label, prediction, folds, fold, accuracy
):
    for name in TABLE_SCHEMAS.keys() - {table}:
        shutil.copy(f"{medium_data}/{name}.parquet", tmp_path)
    records = pq.read_table(f"{medium_data}/{table}.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row[label]
        for row in records
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    }
    for row in (row for row in records if row["doc_id"] in true_labels):
        row[label] = "wrong" if label == "lang" else 1 - row[label]
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table], records), tmp_path / f"{table}.parquet"
    )
    predicted_labels = dict(
        rows(query(spark, str(tmp_path)).filter("held_out"), "doc_id", prediction)
    )
    assert sum(
        predicted_labels[doc_id] == value for doc_id, value in true_labels.items()
    ) >= accuracy * len(true_labels)


@pytest.mark.parametrize(
    "query, column, value",
    [
        (queries.document_languages, "lang_pred", "und"),
        (queries.toxicity_scores, "score", 0.5),
        (queries.quality_scores, "score", 0.5),
        (queries.quality_verdicts, "rule", None),
    ],
)
def test_returns_default_predictions_without_labels(
    spark, tmp_path, query, column, value
):
    data_dir = write_input_tables(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS)))
    assert rows(query(spark, data_dir), column) == [(value,)] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.toxicity_scores,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_input_tables(tmp_path))) == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    clean_texts = [generate_text(rng, 100) for _ in range(9)]
    benchmark_text = generate_text(rng, 12)
    low_quality_texts = [text.replace(" ", " | ") for text in clean_texts[:5]]
    # The email address is synthetic.
    texts = [
        *clean_texts[:6],
        *low_quality_texts,
        f"{clean_texts[0]} more",
        f"{clean_texts[6]} {benchmark_text}",
        f"{clean_texts[7]} ann@example.com",
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, int(doc_id < 6)) for doc_id in range(10)]
    data_dir = write_input_tables(
        tmp_path,
        documents=list(enumerate(texts)),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    result = collect_records(corpus_pipeline.run(spark, data_dir))
    processor = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    assert {row["doc_id"]: row["text"] for row in result} == dict(
        enumerate(clean_texts[:6])
    ) | {13: f"{clean_texts[7]} [EMAIL]"}
    assert all(
        (row["ids"], row["n_chars"])
        == (processor.encode(row["text"]), len(row["text"]))
        for row in result
    )
