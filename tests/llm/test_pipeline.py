from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gigatlas.llm import jobs
from gigatlas.sources import scratch
from gigatlas.sources.scratch import materialise
from tests.llm.brute_force import (
    near_dedup_reference,
    exact_dedup_reference,
    simhash_reference,
    concat_and_chunk_reference,
    pieces_of,
)
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_preserved
from tests.support import collect_by_key, collect_records


def texts_of(docs):
    return {
        doc_id: row["text"] for doc_id, row in collect_by_key(docs, "doc_id").items()
    }


@pytest.fixture(scope="module", autouse=True)
def one_toxicity_model():
    """Cache the toxicity model for this module, since it depends only on the data directory."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "toxicity_model", cache(jobs.toxicity_model))
        yield


@pytest.fixture(scope="module")
def scratch_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("scratch")


@pytest.fixture(scope="module")
def handed_on(spark, edited_dir, scratch_dir):
    """Run the full pipeline and return each stage's input, followed by the final output."""
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            docs.toArrow()
        ) or stage(spark, docs, data_dir)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages)
        patch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
        result = corpus_pipeline.run(spark, edited_dir)
    return [*stage_inputs, result]


def test_only_final_stage_output_remains_in_scratch(handed_on, scratch_dir):
    assert [
        stage_dir.name.rpartition("-")[0] for stage_dir in scratch_dir.glob("*/*")
    ] == ["packing"]


def test_documents_pass_through_unchanged(handed_on):
    input_docs = collect_by_key(handed_on[0], "doc_id")
    for docs in handed_on[1:5]:
        assert docs.schema == handed_on[0].schema
        assert all(
            row == input_docs[doc_id]
            for doc_id, row in collect_by_key(docs, "doc_id").items()
        )


def test_drops_toxic_documents_and_keeps_clean_ones(handed_on, edited_dir):
    retained_texts = texts_of(handed_on[1])
    labels = pq.read_table(f"{edited_dir}/labels.parquet").to_pylist()
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_texts) for row in labels
    )
    assert outcomes[1, False] > 4 * outcomes[1, True]
    assert outcomes[0, True] > 100 * outcomes[0, False]


def test_each_dedup_stage_keeps_first_document_per_group(handed_on):
    input_texts, exact_deduped, near_deduped = map(texts_of, handed_on[1:4])
    assert set(exact_deduped) == {
        keep_id for _, keep_id, *_ in exact_dedup_reference(input_texts)
    }
    fingerprints = {
        doc_id: simhash_reference(text) for doc_id, text in exact_deduped.items()
    }
    assert set(near_deduped) == set(near_dedup_reference(fingerprints).values())
    assert len(near_deduped) < len(exact_deduped) < len(input_texts)


def test_mixing_shifts_tokens_to_curated_domains(handed_on):
    def compute_science_share(docs):
        token_counts = [
            (row["source"], len(row["text"].split())) for row in collect_records(docs)
        ]
        science_tokens = sum(
            n for source, n in token_counts if source in jobs.DOMAIN_SOURCES["science"]
        )
        return science_tokens / sum(n for _, n in token_counts)

    before, after = map(compute_science_share, handed_on[3:5])
    assert abs(after - 0.2) < min(0.03, abs(before - 0.2))


def test_mixing_exhausts_scarcest_domain(handed_on):
    domain_by_source = {
        source: name
        for name, sources in jobs.DOMAIN_SOURCES.items()
        for source in sources
    }
    before, after = (
        Counter(
            domain_by_source.get(source, "web") for source in docs["source"].to_pylist()
        )
        for docs in handed_on[3:5]
    )
    assert any(after[domain] == before[domain] for domain in before)


def test_packed_output_matches_mixed_documents(handed_on, library_ids):
    rows = collect_records(handed_on[5].drop("ids_crc32"))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(
        piece
        for doc_id, text in texts_of(handed_on[4]).items()
        for piece in pieces_of(doc_id, [*library_ids(text), 0], 2_048)
    )
    assert sum(row["length"] for row in rows) > 0.99 * 2_048 * len(
        concat_and_chunk_reference(rows, 2_048)
    )


def iter_stage_results(spark, docs, edited_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs := materialise(stage(spark, docs, edited_dir), name))


def test_all_stages_handle_edge_case_rows(spark, odd_docs, edited_dir):
    non_toxic, exact_deduped, near_deduped, mixed, packed = iter_stage_results(
        spark, odd_docs, edited_dir
    )
    assert non_toxic.count() == len(EDGE_CASE_ROWS)
    assert_rows_preserved(exact_deduped, odd_docs, [1, 3, 4, 5, 6, 8, 9])
    assert_rows_preserved(near_deduped, odd_docs, [1, 4, 5, 6, 8])
    assert_rows_preserved(mixed, odd_docs, [1, 4, 5, 6, 8])
    assert {row.doc_id for row in packed.select("doc_id").collect()} == {1, 4, 5, 6, 8}


def test_all_stages_handle_empty_input(spark, no_docs, edited_dir):
    assert [
        result.count() for result in iter_stage_results(spark, no_docs, edited_dir)
    ] == [0] * 5
