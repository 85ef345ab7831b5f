from lakestrata.llm.licenses import NOTICES, find_notices


def test_notices_are_found_anywhere_in_a_text(spark):
    filler = " ".join(f"w{i}" for i in range(100))
    rows = [(i * 10 + k, " ".join(f"v{j}" for j in range(k * 5)) + " " + text + "\n" + filler)
            for i, (_, text) in enumerate(NOTICES) for k in range(5)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, filler), (903, "under the")], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_notices(docs, NOTICES).collect() if r.share == 1}
    assert found == {(i * 10 + k, name) for i, (name, _) in enumerate(NOTICES) for k in range(5)}
    assert find_notices(docs.limit(0), NOTICES).count() == 0


def test_notices_that_differ_in_a_word_are_told_apart(spark):
    texts = {
        "All-Rights-Reserved": "Copyright the authors. All rights reserved.",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "LGPL-3.0": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                    "either version 3 of the License, or (at your option) any later version.",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
               "that the following conditions are met:"}
    filler = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(i, f"{filler} {t} {filler}") for i, t in enumerate(texts.values())], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_notices(docs, NOTICES).collect()) == list(enumerate(texts))
