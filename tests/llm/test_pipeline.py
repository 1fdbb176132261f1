from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.llm.test_exact_dedup import reference_exact_duplicates
from tests.llm.test_mixing import reference_targets, count_words
from tests.llm.test_simhash import reference_simhash_components, reference_fingerprint
from vitalrisk.llm import queries
from vitalrisk.llm.stages import read_stage


def run_stages(spark, input_dir, output_dir):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    dfs += [
        read_stage(spark, str(output_dir), name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += count_words(row.text)
    return word_counts


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, tmp_path):
    raw, identified, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, medium_dir, tmp_path
    )
    assert set(identified) <= set(raw) and len(identified) >= 0.99 * len(raw)

    keep_ids = {
        keep_id
        for _, keep_id, *_ in reference_exact_duplicates(row[:2] for row in identified)
    }
    assert sorted(exact_deduped) == sorted(
        row for row in identified if row.doc_id in keep_ids
    )

    roots = reference_simhash_components(
        {row.doc_id: reference_fingerprint(row.text) for row in exact_deduped}
    )
    assert sorted(near_deduped) == sorted(
        row for row in exact_deduped if roots[row.doc_id] == row.doc_id
    )
    assert len(near_deduped) < len(exact_deduped) < len(identified)

    word_counts = count_words_by_source(mixed)
    for source, target in reference_targets(
        count_words_by_source(near_deduped)
    ).items():
        assert abs(word_counts[source] - target) <= 0.5

    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [(row.doc_id, tokenizer.encode(row.text)) for row in mixed]
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(expected)
    assert all(row.round_trip for row in encoded)


@pytest.mark.parametrize(
    ("name", "dropped", "copies"),
    [
        ("language_id", {1, 2, 3, 4}, 2),
        ("exact_dedup", {2, 8}, 1),
        ("simhash_near_dedup", {2, 3, 8}, 1),
        # The largest source is downsampled, and document 6 falls beyond its cutoff.
        ("mix_sources", {1, 2, 3, 6}, 6),
        ("sentencepiece", set(), 2),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, dropped, copies):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_edge_case_documents(spark), ""
    )
    id_counts = Counter(row.doc_id for row in result.collect())
    assert {
        row[0] for row in EDGE_CASE_ROWS
    } - id_counts.keys() == dropped and id_counts[7] == copies


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, empty):
    docs = documents(spark, []) if empty else make_edge_case_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    _, identified, exact_deduped, _, mixed, encoded = run_stages(
        spark, tmp_path, tmp_path / "out"
    )
    assert not {1, 2, 3, 4} & {row.doc_id for row in identified}
    assert [row.doc_id for row in exact_deduped if row.doc_id in (7, 8)] == (
        [] if empty else [7]
    )
    assert len(encoded) == len(mixed) and bool(encoded) != empty
