import corpus_pipeline
from gearhum.storage.paths import SharedPath
from gearhum.storage.scratch import materialized
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    generate_prose,
    make_dirty_documents,
)


def run_stages(spark, docs_df):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialized(stage(spark, docs_df, ""))
        yield name, docs_df


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {
        doc_id: generate_prose(doc_id, 100 + 3 * doc_id) for doc_id in range(10, 30)
    }
    dirty_texts = {
        40: generate_prose(40, 200).upper(),
        41: clean_texts[10].replace(" ", "\n", 3),
        42: clean_texts[11].replace("the", "The", 1),
        # The email address is synthetic.
        43: f"{generate_prose(43)} Write to someone@example.org.",
    }
    docs_df = make_dirty_documents(spark, generate_prose(1), "short")
    docs_df = docs_df.unionByName(
        make_documents(spark, clean_texts | dirty_texts), allowMissingColumns=True
    )
    *stage_outputs, (_, chunks_df) = run_stages(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for _, df in stage_outputs)
    assert {
        name: {row.doc_id for row in df.collect()} - {*clean_texts}
        for name, df in stage_outputs
    } == {
        "quality_rules": {1, None, 41, 42, 43},
        "exact_dedup": {1, 42, 43},
        "simhash_near_dedup": {1, 43},
        "pii": {1, 43},
    }
    texts = {
        doc_id: row.text for doc_id, row in index_by_id(stage_outputs[-1][1]).items()
    }
    assert texts == clean_texts | {
        1: generate_prose(1),
        43: f"{generate_prose(43)} Write to [EMAIL].",
    }
    assert {chunk.doc_id for chunk in chunks_df.collect()} == texts.keys()


def test_empty_input_produces_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_deletes_superseded_intermediate_output_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def drop_one(_, docs_df, __):
        input_paths.append(SharedPath(spark, docs_df.inputFiles()[0]))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs_df.filter(f"doc_id != {len(input_paths)}")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_one", drop_one)] * 4)
    make_documents(spark, list("abcdef")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert index_by_id(corpus_pipeline.run(spark, str(tmp_path))).keys() == {0, 5}
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [path.exists() for path in input_paths] == [True, False, False, False]
