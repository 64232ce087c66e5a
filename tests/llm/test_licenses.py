"""Tests for the license classifier on text outside its training set."""

import random
from itertools import islice

import numpy as np
import pytest

from kinrisk.llm import queries
from kinrisk.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from kinrisk.llm.licenses.classifier import LicenseModel
from kinrisk.llm.licenses.examples import generate_synthetic_notices
from kinrisk.llm.licenses.templates import LICENSE_FAMILIES
from kinrisk.llm.licenses.words import ngrams, tokenize
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.plans import get_physical_plan

# Synthetic license notices and hard negatives that resemble them.
HELD_OUT = {
    "Our code is distributed under the permissive MIT licence, see LICENSE.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "The plugin is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is available under the AGPL.": "AGPL",
    "Icons are provided under the GPLv3.": "GPL",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Photo by Ann, licensed under CC BY 2.0.": "CC-BY",
    "Slides published under a CC BY-NC-SA 3.0 licence.": "CC-BY-NC",
    "© 2020 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "Redistribution and use in source and binary forms, with or without\nmodification,\n"
    "are permitted provided that the following conditions are met:": "BSD",
    "The data is released under CC0.": "public-domain",
    "Er kam mit dem Zug und mit guter Laune.": UNKNOWN,
    "She studied at MIT and then got a pilot's license.": UNKNOWN,
    "The Apache lived under hard conditions.": UNKNOWN,
    "This tool is licensed under the Frobnitz Community License.": UNKNOWN,
    "Human rights are not reserved for all who ask.": UNKNOWN,
}

# Full notices with fictional authors, mapped to all expected licenses.
NOTICES = {
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nEveryone is permitted to copy and"
    " distribute verbatim copies of this license document, but changing it is not allowed.": "GPL",
    "The GNU General Public License is a free, copyleft license for software and other kinds of"
    " works. The licenses for most software are designed to take away your freedom.": "GPL",
    "   Apache License\n   Version 2.0, January 2004": "Apache",
    "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999": "LGPL",
    "This project is MIT licensed.": "MIT",
    "A small BSD-licensed parser.": "BSD",
    "License: GPL": "GPL",
    '"license": "ISC",': "ISC",
    "Dieses Werk ist lizenziert unter CC BY-NC 4.0.": "CC-BY-NC",
    "Der Text steht unter der Lizenz CC BY-SA 3.0.": "CC-BY-SA",
    "Ce logiciel est distribué sous licence MPL 2.0.": "MPL",
    "Las fotos se publican bajo licencia CC BY-ND.": "CC-BY-ND",
    "SPDX-License-Identifier: MIT OR GPL-3.0-only": "GPL MIT",
    "SPDX-License-Identifier: (LGPL-2.1-or-later AND BSD-3-Clause)": "BSD LGPL",
    "Dual licensed under the Apache License, Version 2.0 or the MIT license.": "Apache MIT",
    "This code is not licensed under the GPL.": "",
    "The fonts are no longer available under the Apache License.": "",
    "Dieses Bild ist nicht lizenziert unter CC BY.": "",
    "It is not MIT licensed.": "",
    "It is not released under the GPL. It is released under the MIT License.": "MIT",
    "The GPL and the BSD license were compared in a seminar.": "",
    "The taxi is licensed under city law. MIT is two stops away.": "",
    "Copyright (c) 2019 Ann Example. All rights reserved.\n\nRedistribution and use in source and"
    " binary forms, with or without modification, are permitted provided that the following"
    " conditions are met:": "BSD",
    "Copyright Example Corp. All rights reserved. Licensed under the MIT License.": "MIT",
    "Unauthorized copying of this file is strictly prohibited.\nIcons are licensed under CC BY.": (
        "CC-BY proprietary"
    ),
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


def predict_probabilities(model, text):
    active_weights = [
        model.weights[ngram]
        for ngram in ngrams(tokenize(text))
        if ngram in model.weights
    ]
    return 1 / (1 + np.exp(-np.sum([model.bias, *active_weights], axis=0)))


def test_detects_held_out_notices_and_rejects_hard_negatives(spark, model):
    rows = [
        (i, f"{generate_text(i, 30)}\n{text}\n\n{generate_text(i, 20)}")
        for i, text in enumerate(HELD_OUT)
    ]
    results = scan_licenses(documents(spark, rows), model).sort("doc_id").collect()
    assert dict(zip(HELD_OUT, (row.license for row in results))) == HELD_OUT
    for text, row in zip(HELD_OUT, results):
        for finding in row.findings:
            assert finding.paragraph == 1
            expected = predict_probabilities(model, text)[
                [model.classes.index(finding.family), 0]
            ]
            assert (finding.probability, finding.unknown) == pytest.approx(
                tuple(expected)
            )


def test_common_notices_return_expected_licenses(spark, model):
    results = scan_licenses(documents(spark, enumerate(NOTICES)), model).collect()
    assert {row.text: " ".join(row.licenses) for row in results} == NOTICES


def test_paragraphs_and_similarities_match_reference(spark, model):
    def extract_paragraph_ngrams(text):
        paragraphs = []
        for block in text.split("\n\n"):
            for i, line in enumerate(block.split("\n")):
                is_continuation = i and (
                    paragraphs[-1][-1].isalpha() or paragraphs[-1][-1] == ","
                )
                paragraphs.append(
                    f"{paragraphs.pop()} {line}" if is_continuation else line
                )
        return [set(ngrams(tokenize(paragraph))) for paragraph in paragraphs]

    def add_noise(sentence):
        words = [word for word in sentence.split() if rng.random() > 0.12]
        return "".join(
            word + rng.choices([" ", "\n", "\n\n"], [40, 5, 1])[0] for word in words
        )

    rng = random.Random(0)
    families = ("BSD", "ISC", "MIT")
    sentences = [
        sentence for name in families for sentence in LICENSE_FAMILIES[name].notices
    ]
    texts = [
        "".join(map(add_noise, rng.sample(sentences, 3))).strip() for _ in range(40)
    ]
    outcomes = set()
    for row in scan_licenses(documents(spark, enumerate(texts)), model).collect():
        for finding in (
            candidate for candidate in row.findings if candidate.family in families
        ):
            paragraph_ngrams = extract_paragraph_ngrams(row.text)[finding.paragraph]
            templates = (
                set(ngrams(tokenize(text)))
                for text in LICENSE_FAMILIES[finding.family].notices
            )
            assert finding.similarity == max(
                len(template & paragraph_ngrams) / len(template)
                for template in templates
            )
            outcomes.add((finding.confirmed, finding.similarity >= 0.75))
    assert outcomes == {(True, True), (False, False)}


def test_shared_boilerplate_confirms_only_the_named_family(spark, model):
    headers = {
        " ".join(LICENSE_FAMILIES[name].notices): [name]
        for name in ("AGPL", "GPL", "LGPL")
    }
    # Synthetic notice that reuses a sentence from the Apache header.
    headers[
        "You may obtain a copy of the License at http://www.example.org/licenses/LICENSE"
    ] = []
    results = scan_licenses(
        documents(spark, enumerate(headers)), model, min_probability=0
    ).collect()
    assert {row.text: row.licenses for row in results} == headers


def test_repeated_license_outranks_single_higher_probability_mention(spark):
    weights = {"licensed": [-6.0, 4.0, 9.0]}
    model = LicenseModel((UNKNOWN, "GPL", "AGPL"), [3.0, -3.0, -3.0], weights)
    text = (
        "Licensed under the GPL.\n" * 2
        + "It may be linked with works licensed under the AGPL."
    )
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert (row.license, row.licenses) == ("GPL", ["AGPL", "GPL"])


def test_breaks_probability_ties_by_family_name(spark):
    tied_model = LicenseModel(
        (UNKNOWN, "MIT", "ISC"), [3.0, -3.0, -3.0], {"licensed": [-6.0, 6.0, 6.0]}
    )
    (row,) = scan_licenses(
        documents(spark, [(1, "Licensed under MIT or ISC.")]), tied_model
    ).collect()
    assert (row.license, row.licenses) == ("ISC", ["ISC", "MIT"])


def test_model_is_accurate_and_calibrated_on_unseen_examples(model):
    examples = list(islice(generate_synthetic_notices(seed=99), 2000))
    predicted = np.array([predict_probabilities(model, text) for text, _ in examples])
    labels = np.array(
        [np.isin(model.classes, families or UNKNOWN) for _, families in examples]
    )
    assert ((predicted >= 0.5) == labels)[:, 1:].all(axis=1).mean() > 0.96
    assert predicted.mean(axis=0) == pytest.approx(labels.mean(axis=0), abs=0.02)
    assert predict_probabilities(model, "").argmax() == model.classes.index(UNKNOWN)


def test_handles_edge_case_rows(spark, model):
    dual_notice = (
        "Licensed under the Apache License.\nAlso released under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(0, 50_000)}\n{dual_notice}"),
        (4, "the MIT License"),
        (None, dual_notice),
    ]
    results = scan_licenses(
        with_colliding_columns(documents(spark, [*rows, rows[1]])), model
    ).collect()
    dual_licenses = ["Apache", "MIT"]
    assert {row.doc_id: row.licenses for row in results} == {
        1: [],
        2: [],
        3: dual_licenses,
        4: [],
        None: dual_licenses,
    }
    (mention,) = next(row.findings for row in results if row.doc_id == 4)
    assert (mention.family, mention.confirmed, len(results)) == ("MIT", False, 6)
    assert_columns_preserved(results)
    assert scan_licenses(documents(spark, []), model).isEmpty()


def test_query_detects_sample_notices_without_udfs_or_shuffle(spark, larger_sample):
    texts = dict(
        queries.read_corpus(spark, larger_sample).select("doc_id", "text").collect()
    )
    result_df = queries.document_licenses(spark, larger_sample)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "icense" in text or "rights reserved" in text
    }
    assert (
        expected_ids
        and {row.doc_id for row in result_df.collect() if row.licenses} == expected_ids
    )
