import pytest

from gearhum.llm.documents import read_documents
from gearhum.llm.licences import scan_licences, train_licence_model
from gearhum.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_prose,
    read_document_texts,
    make_dirty_documents,
)

# Synthetic paragraphs whose wording does not appear in the training data.
HELD_OUT_LICENCE_CASES = {
    "Our tool is licensed under the MIT licence, like its plugins.": "MIT",
    'Licensed under the Apache License,\n# Version 2.0 (the "License");': "Apache",
    "gizmo is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is released under the GNU Affero General Public License v3.": "AGPL",
    "This library is released under the GNU General Public License, version 2 or later.": "GPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Maps are available under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "The figures are licensed under CC BY 4.0.": "CC-BY",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "My fishing license expired under the new rules.": "unknown",
    "An Apache helicopter was released from service.": "unknown",
    "Is the MIT License better than the GPL?": "unknown",
    "All seats are reserved, and human rights are on the agenda.": "unknown",
    "The general public may copy the timetable.": "unknown",
    "Licensed under the Example Corporation Agreement.": "unknown",
}
LICENCE_BY_PHRASE = {
    "CC BY-NC": "CC-BY-NC",
    "GNU General": "GPL",
    "Apache License": "Apache",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_classifies_held_out_notices_and_ignores_incidental_mentions(spark, model):
    actual = index_by_id(
        scan_licences(make_documents(spark, list(HELD_OUT_LICENCE_CASES)), model)
    )
    assert {
        text: actual[doc_id].family
        for doc_id, text in enumerate(HELD_OUT_LICENCE_CASES)
    } == HELD_OUT_LICENCE_CASES


def test_detects_all_sample_corpus_notices_without_false_positives(
    spark, model, medium_data
):
    actual = index_by_id(scan_licences(read_documents(spark, medium_data), model))
    assert {doc_id: row.families for doc_id, row in actual.items()} == {
        doc_id: sorted(
            family for phrase, family in LICENCE_BY_PHRASE.items() if phrase in text
        )
        for doc_id, text in read_document_texts(medium_data).items()
    }


def test_classifies_paragraphs_of_long_text_independently(spark, model):
    text = f"Released under the MIT License.\n{generate_prose(1, 20_000)}\n\nAll rights reserved."
    actual = index_by_id(
        scan_licences(make_documents(spark, [text, *EDGE_CASE_TEXTS]), model)
    )
    assert (actual[0].families, actual[0].n_notices) == (["MIT", "proprietary"], 2)
    assert {row.family for doc_id, row in actual.items() if doc_id} == {"unknown"}


def test_prediction_without_similar_template_counts_as_uncertain(spark, model):
    docs_df = make_documents(
        spark, ["It was released, as Mozilla Public License 2.0 (MPL) code."]
    )
    assert scan_licences(docs_df, model).first()[1:] == (
        "unknown",
        None,
        None,
        [],
        0,
        1,
    )


def test_custom_training_examples_add_licence_family(spark):
    notice = "Shared on the Friendly Neighbour Covenant."
    texts = [notice, *(f"{generate_prose(n, 5)} {notice}" for n in range(9))]
    rows = (
        {"family": "FNC", "text": text, "is_template": text == notice} for text in texts
    )
    examples_df = create_dataframe(
        spark, rows, "family string, text string, is_template boolean"
    )
    model = train_licence_model(spark, examples_df)
    assert (
        scan_licences(make_documents(spark, [f"A poem. {notice}"]), model)
        .first()
        .family
        == "FNC"
    )


def test_scans_dirty_rows_once_per_id_and_handles_empty_input(spark, model):
    actual = index_by_id(
        scan_licences(
            make_dirty_documents(spark, "All rights reserved.", "Hello"), model
        )
    )
    assert {doc_id: row.n_notices for doc_id, row in actual.items()} == {
        1: 1,
        2: 0,
        3: 0,
    }
    assert scan_licences(make_documents(spark, []), model).isEmpty()
