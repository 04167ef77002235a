import re

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.licenses import (
    classify_paragraphs,
    build_notice_examples,
    scan_licenses,
    train_license_model,
)
from starmart.session import create_small_df
from tests.llm.corpus import documents, generate_words, text
from tests.support import column, run_duckdb_query, get_final_plan, rows

# Synthetic notices; none matches a training template verbatim.
LICENSE_TEXTS = [
    ("MIT", "Copyright 2020 Somebody. The code is distributed under the MIT licence."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of it.",
    ),
    ("Apache", "# SPDX-License-Identifier: Apache-2.0"),
    (
        "GPL",
        "You can modify it under the terms of the GNU General\nPublic License, version 2.",
    ),
    (
        "LGPL",
        "The library is licensed under the GNU Lesser General Public License v2.1.",
    ),
    ("CC-BY", "Photos are licensed under CC BY 4.0."),
    (
        "CC-BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    ("CC-BY-NC-SA", "LICENSED UNDER CC BY-NC-SA 3.0"),
    ("proprietary", "© 2024 Example Ltd. All Rights Reserved."),
    ("unknown", "Their fishing license was released under a new general rule."),
    ("unknown", "Licensed under the Imaginary Widget License."),
    ("unknown", "Apache helicopters were on show for the general public."),
]
SHORT_FORMS = {
    "MIT License": ["MIT"],
    "License: MIT": ["MIT"],
    "This project is MIT licensed.": ["MIT"],
    "Apache License\nVersion 2.0, January 2004": ["Apache"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL"],
    "License: GPLv3": ["GPL"],
    "BSD 3-Clause License": ["BSD"],
    "Mozilla Public License Version 2.0": ["MPL"],
    "Distributed under the terms of the Eclipse Public License v. 2.0.": ["EPL"],
    "Distributed under the terms of the Zope Public License v. 2.0.": [],
    "This code is not licensed under the MIT License.": [],
    "It is not released under the MIT License or the BSD License.": [],
    "Licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(build_notice_examples(spark))


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, model):
    docs = documents(
        spark, [(n, notice) for n, (_, notice) in enumerate(LICENSE_TEXTS)]
    )
    result = scan_licenses(docs, model)
    assert [detected for _, detected in rows(result, "doc_id", "license")] == [
        f for f, _ in LICENSE_TEXTS
    ]
    assert "Python" not in get_final_plan(result)
    assert set(column(scan_licenses(docs, model, min_match=1.01), "license")) == {
        "unknown"
    }


def test_handles_titles_labels_negations_and_dual_licenses(spark, model):
    result = scan_licenses(documents(spark, list(enumerate(SHORT_FORMS))), model)
    detected = [
        families for _, families in rows(result, "doc_id", "sort_array(notices.family)")
    ]
    assert dict(zip(SHORT_FORMS, detected)) == SHORT_FORMS


def test_paragraph_scores_match_naive_implementation(spark, model):
    docs = documents(
        spark, [(n, notice) for n, (_, notice) in enumerate(LICENSE_TEXTS)]
    )
    predictions = rows(classify_paragraphs(docs, model))
    assert len(predictions) == len(LICENSE_TEXTS)
    for (_, notice), (_, _, family, probability, match_score) in zip(
        LICENSE_TEXTS, predictions
    ):
        words = re.findall(r"[^\W_]+", notice.lower().replace("licenc", "licens"))
        ngram_ids = {
            n
            for n, ngram in enumerate(model.grams)
            if f" {ngram} " in f" {' '.join(words)} "
        }
        odds = np.exp(model.bias + model.weights[sorted(ngram_ids)].sum(axis=0))
        overlaps = [
            len(ngram_ids.intersection(t)) / len(t)
            for t in model.templates.get(family, [])
        ]
        assert (family, match_score) == (
            model.families[odds.argmax()],
            max(overlaps, default=0),
        )
        assert probability == pytest.approx(odds.max() / odds.sum(), abs=0.01)


def test_learns_new_license_family_from_labelled_examples(spark):
    examples = [
        ("Otter", f"Part {n} is covered by the Otter Community Terms.")
        for n in range(40)
    ]
    examples_df = create_small_df(spark, examples, "family string, text string")
    model = train_license_model(build_notice_examples(spark).union(examples_df))
    docs = documents(
        spark, [(1, "All of it is covered by the Otter Community Terms, too.")]
    )
    assert column(scan_licenses(docs, model), "license") == ["Otter"]


def test_scan_handles_edge_cases(spark, model, like_a_cluster):
    notice = "Released under the MIT License."
    data = [
        (1, f"{text(generate_words(0, 100_000))}.\n{notice}\n\nAll rights reserved."),
        *[(2, notice)] * 3,
        (None, notice),
        (3, None),
        (4, ""),
    ]
    result = scan_licenses(documents(spark, data), model).collect()
    detected = {
        row.doc_id: sorted((n.paragraph, n.family) for n in row.notices)
        for row in result
    }
    mit = [(0, "MIT")]
    assert detected == {
        1: [(1, "MIT"), (2, "proprietary")],
        2: mit,
        None: mit,
        3: [],
        4: [],
    }
    assert len(result) == len(data)
    assert (
        len({n.probability for row in result for n in row.notices if n.family == "MIT"})
        == 1
    )
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_untrained_model_predicts_unknown(spark):
    untrained = train_license_model(build_notice_examples(spark).limit(0))
    docs = documents(spark, [(1, "All rights reserved.")])
    assert column(scan_licenses(docs, untrained), "license") == ["unknown"]


def test_query_detects_license_notices(spark, larger_shop):
    notices = {
        "Apache": "Licensed under the Apache License",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL": "licensed under the GNU General Public License",
        "MIT": "Released under the MIT License",
        "proprietary": "All rights reserved",
    }
    _, docs = run_duckdb_query("SELECT doc_id, text FROM documents", larger_shop)
    detected = dict(
        rows(queries.license_scan(spark, larger_shop), "doc_id", "families")
    )
    for doc_id, content in docs:
        assert detected[doc_id] == ",".join(
            family for family, notice in notices.items() if notice in content
        )
