"""Known notices get their family, other licences are unknown, and ordinary text states none."""

import random
import textwrap

import pytest

from tierpay.llm.licence_texts import NOTICES
from tierpay.llm.licences import UNKNOWN, fit, scan_licences, train

WORDS = "the of in on time version work file public under copy person house river with stone any terms free to and".split()


@pytest.fixture(scope="module")
def ordinary():
    rng = random.Random(4)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 80))) for _ in range(1500)]


def test_held_out_statements(spark, ordinary):
    model = fit(ordinary[:1000])
    cases = {  # wordings that differ from the notices the model knows
        "Copyright 2020 Jo. Released under the MIT license": "MIT",
        "Some tool is licensed under the Apache License, Version 2.0, see below": "Apache-2.0",
        "all files: licensed under CC BY-NC 4.0": "CC-BY-NC",
        "The text is licensed under the GNU General Public License, version 3 or later": "GPL",
        "Licensed under the Frobnicator License.": UNKNOWN}
    rows = [(i, f"{ordinary[i]}\n\n{text}\n{ordinary[-i - 1]}", "x") for i, text in enumerate(cases)]
    rows += [(100 + i, text, None) for i, text in enumerate(ordinary[1000:])] + [(9, None, "x"), (10, "", "x"), (11, "\n\n", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    got = {r.doc_id: [(x.paragraph, x.family) for x in r.licences] for r in scan_licences(frame, model).collect()}
    assert len(got) == len(rows)
    for i, family in enumerate(cases.values()):
        assert got[i] == [(2, family)], rows[i]
    assert sum(bool(found) for doc, found in got.items() if doc >= 9) <= 2


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licences(none, train(none)).count() == 0


def families(spark, model, texts):
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    return [[found.family for found in r.licences] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_wrapped_and_reworded_notices(spark, ordinary):
    model = fit(ordinary[:1000])
    wrapped = [(family, "\n".join(textwrap.wrap(text, 76, initial_indent="# ", subsequent_indent="# ")))
               for family in ("MIT", "GPL", "LGPL", "Apache-2.0", "Zlib", "BSD") for text in NOTICES[family] if len(text) > 150]
    got = families(spark, model, [f"Some words before.\n\n{text}\n\nand after" for _, text in wrapped])
    assert got == [[family] for family, _ in wrapped]
    reworded = {"Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply.": "CC-BY-SA",
                "The library and its manual are distributed under the GNU Lesser General Public License.": "LGPL",
                "Our fonts are made available under the Apache License 2.0": "Apache-2.0",
                "The data are available under the Openfoo Community License 2.0": UNKNOWN}
    assert families(spark, model, list(reworded)) == [[family] for family in reworded.values()]


def test_everyday_licences_are_none(spark, ordinary):
    texts = ["She has a licence to sell alcohol under the terms of the Act, version of 1998", "His driving license was taken away by the police.",
             "The company holds a licence to mine copper under the law of 1956.", "The terms of the contract were free of any conditions.",
             "Word " * 30000, "The pub got its licence back"]
    assert families(spark, fit(ordinary[:1000]), texts) == [[]] * len(texts)
