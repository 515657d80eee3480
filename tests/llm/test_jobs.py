"""Integration tests for the jobs and the pipeline on the sample corpus."""

import zlib
from collections import Counter
from hashlib import sha256
from unittest.mock import Mock

import duckdb
import pytest

import corpus_pipeline
from reeltally import cli
from reeltally.llm import jobs, jobs_sql
from reeltally.llm.__main__ import JOBS
from reeltally.llm.corpus import read_documents, materialize
from reeltally.llm.credentials import REDACTION_MASK
from reeltally.sources.outputs import Output
from tests.builders import read_rows
from tests.llm.corpora import (
    to_multiset,
    create_docs_df,
    build_edge_case_rows,
    generate_text,
)
from tests.llm.test_passage_dedup import (
    brute_force_passage_dedup as passages_by_brute_force,
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def write_corpus(spark, path, rows, trusted=()):
    create_docs_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in trusted], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.near_copies])
def test_dedup_jobs_match_reference_sql(spark, sample, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(jobs_sql, job.__name__.upper()))
        result_df = job(spark, sample)
        assert (result_df.columns, to_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def test_repeated_passages_match_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in passages_by_brute_force(
            read_documents(spark, sample), 100
        )
    ]
    assert to_multiset(jobs.repeated_passages(spark, sample)) == to_multiset(expected)


def test_predicts_quality_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir / "sf0.1", "labels")
    }
    scored_rows = jobs.quality_scores(spark, str(data_dir / "sf0.1")).collect()
    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    assert held_out_ids == {
        row.doc_id
        for row in scored_rows
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    assert held_out_ids.isdisjoint(
        row.doc_id for row in jobs.trusted_ids(spark, str(data_dir / "sf0.1")).collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 0] <= 0.005 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]
    )


def test_detects_all_short_license_notices_embedded_in_documents(spark, data_dir):
    licenses_by_doc_id = dict(
        jobs.license_findings(spark, str(data_dir / "sf0.1"))
        .select("doc_id", "licenses")
        .collect()
    )
    documents = read_rows(data_dir / "sf0.1", "documents")
    for license_id, notice in [
        ("MIT", "under the MIT License"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]:
        expected = {row["doc_id"] for row in documents if notice in (row["text"] or "")}
        assert (
            expected
            and {
                doc_id
                for doc_id, license_ids in licenses_by_doc_id.items()
                if license_id in license_ids
            }
            == expected
        )


def test_computes_digests_of_token_ids_and_secret_spans(spark, tmp_path):
    # The token and the username are fake.
    text = f"user=ann token={'0a' * 12}"
    input_dir = write_corpus(
        spark, tmp_path, [(1, "Hello world"), (2, None), (3, text)]
    )
    assert sorted(jobs.token_round_trip(spark, input_dir).collect())[:2] == [
        (1, 2, digest("15496,995"), digest("Hello world")),
        (2, 0, digest(""), digest("")),
    ]
    assert sorted(jobs.secret_findings(spark, input_dir).collect())[1:] == [
        (2, 0, 0, 0, digest(""), ""),
        (
            3,
            1,
            0,
            1,
            digest("assign:9:39,hex:15:39"),
            "account:5:8,assign:9:39,hex:15:39",
        ),
    ]


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # The keys, the passwords and the username are fake.
    texts = [
        f'😀 "Api_Key" : "AKIA{"MADEUP00" * 2}"',
        "token=short passwd=madeup",
        "user=ann password=madeup!",
    ]
    assert sorted(
        jobs.secret_findings(
            spark, write_corpus(spark, tmp_path, list(enumerate(texts)))
        ).collect()
    ) == [
        (0, 1, 1, 0, digest("assign:3:35,access:15:35"), "assign:3:35,access:15:35"),
        (1, 1, 0, 0, digest("assign:12:25"), "assign:12:25"),
        (2, 1, 0, 0, digest("assign:9:24"), "account:5:8,assign:9:24,passcode:18:25"),
    ]


def test_encodes_texts_as_token_id_matrices(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, [(1, "Hello world"), (2, None)])
    assert jobs.padded_batches(spark, input_dir).collect() == [
        (2, 0, [1], [0], [2], [[15496, 995]])
    ]


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path):
    # The low-quality texts, the duplicates and the password are synthetic.
    injected_docs = {
        100: "$$$ " * 60,
        101: generate_text(1, 80) + " ",
        102: generate_text(2, 78),
        103: f"{generate_text(103, 80)} password=madeup",
    }
    rows = [
        *((doc_id, generate_text(doc_id, 80)) for doc_id in range(60)),
        *injected_docs.items(),
        *build_edge_case_rows()[:-1],
    ]
    rows += [(doc_id, "$$$ " * doc_id) for doc_id in range(200, 215)]
    input_dir = write_corpus(
        spark, tmp_path, rows, trusted=[*range(40), 103, 9004, 9006, 9007, None]
    )
    docs_df, dropped_ids_by_stage = read_documents(spark, input_dir), []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(
            run_stage(spark, docs_df, input_dir)
        )
        assert docs_df.dtypes == previous_df.dtypes
        dropped_ids_by_stage.append(
            {
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids_by_stage == [
        {100, *range(200, 215), 9001, 9002, 9003, None},
        {1, 9005, None},
        {102},
        set(),
    ]
    redacted_row = docs_df.filter("doc_id = 103").first()
    assert redacted_row.text.endswith(
        f"password={REDACTION_MASK}"
    ) and redacted_row.n_chars == len(redacted_row.text)

    packed_df = corpus_pipeline.run_pipeline(spark, input_dir)
    assert to_multiset(
        packed_df.filter("first_token = 0").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


def test_interrupted_run_resumes_after_last_completed_stage_and_keeps_redacted_text(
    spark, tmp_path, monkeypatch
):
    # The password is fake.
    input_dir = write_corpus(spark, tmp_path, [(1, "password=madeup"), (2, None)])
    output_dir = str(tmp_path / "out")
    mask_spy = Mock(wraps=corpus_pipeline.mask_secrets)
    pack_spy = Mock(wraps=corpus_pipeline.pack_batches, side_effect=InterruptedError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("secret_scan", mask_spy), ("packing", pack_spy)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, input_dir, output_dir, "monday")

    pack_spy.side_effect = None
    batches_df = corpus_pipeline.publish(spark, input_dir, output_dir, "monday")
    assert (mask_spy.call_count, pack_spy.call_count) == (1, 2)
    assert to_multiset(batches_df.select("doc_id", "batch")) == to_multiset(
        [(1, 0), (2, None)]
    )
    redacted_df = (Output(spark, output_dir) / "secret_scan").read_table("secret_scan")
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [(1, f"password={REDACTION_MASK}"), (2, None)]
    )

    corpus_pipeline.publish(spark, input_dir, output_dir, "tuesday")
    assert (mask_spy.call_count, pack_spy.call_count) == (2, 3)


def test_cli_publishes_job_output(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, [(1, "Released under the MIT License.")])
    output_dir = str(tmp_path / "out")
    cli.run_job(
        spark,
        cli.build_parser(JOBS).parse_args(["license_findings", input_dir, output_dir]),
        JOBS,
    )
    assert Output(spark, output_dir).read_table(
        "license_findings"
    ).first().licenses == ["MIT"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
