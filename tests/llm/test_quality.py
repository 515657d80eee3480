import pyarrow as pa
import pytest

from reeltally.llm import quality
from reeltally.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpora import (
    to_multiset,
    create_docs_df,
    build_edge_case_rows,
    generate_text,
    words,
)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_text_features_are_independent_of_other_rows_in_batch():
    text = "BUY now now now ### 42."
    single_features, _ = extract_text_features(pa.array([text]))
    batch_features, has_words = extract_text_features(
        pa.array(["BUY", "", text, " ", "42. now now"])
    )
    assert batch_features[2].tolist() == single_features[
        0
    ].tolist() and has_words.tolist() == [True, False, True, False, True]
    features_by_name = dict(zip(FEATURES, single_features[0]))
    assert [
        features_by_name[name] for name in ("upper_case", "stutters", "repeated_pairs")
    ] == [3 / 53, 2 / 11, 1 / 11]


def test_estimates_prior_and_filters_low_quality_docs_without_negative_labels(
    spark, as_if_large
):
    # Synthetic low-quality documents: all-caps text and a single repeated word.
    low_quality_texts = [
        *("!! ".join(words(n, 80)).upper() for n in range(450)),
        *(f"{generate_text(n, 1)} " * 80 for n in range(450)),
    ]
    docs_df = create_docs_df(
        spark,
        list(
            enumerate(
                [*(generate_text(seed, 80) for seed in range(2100)), *low_quality_texts]
            )
        ),
    )
    model = quality.fit(quality.measure(docs_df, ids(spark, range(0, 2100, 3))))
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert to_multiset(quality.keep_good(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id < 2100")
    )


def test_negative_class_risk_stays_non_negative(spark):
    docs_df = create_docs_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 50) if doc_id < 20 else "$$$ " * 50)
            for doc_id in range(40)
        ],
    )
    examples = quality.measure(docs_df, ids(spark, range(20)))
    # With a greatly overestimated prior, the unbiased risk alone would decrease without bound as the weights grow.
    model = quality.fit(examples, prior=0.9)
    _, trusted_negative_loss, corpus_negative_loss = quality._mean_losses(
        examples, model.weights
    )
    assert corpus_negative_loss[0] - 0.9 * trusted_negative_loss[0] == pytest.approx(
        0, abs=0.01
    )


def test_scores_every_edge_case_row(spark):
    scores = quality.score_quality(
        create_docs_df(spark, build_edge_case_rows()),
        ids(spark, [9004, 9004, 9005, None, 1]),
    ).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in build_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score == 0} == {9001, 9002, 9003, None}


@pytest.mark.parametrize("rows", [[(1, "words"), (2, None)], []])
def test_no_text_is_rejected_when_trusted_docs_have_no_words(spark, rows):
    scores_df = quality.score_quality(create_docs_df(spark, rows), ids(spark, [2]))
    assert to_multiset(scores_df) == to_multiset(
        (doc_id, float(text is not None)) for doc_id, text in rows
    )
