import re

from lakestrata.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "a b c d e f g h i " * 3,
         "x " * 40, "same line here\n\nsame line here\n \nü|ß\u00a0é", "$ % & <b>\r\nend\r\nend\r\n",
         " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 25}" for i in range(60))]


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    for row in quality.measure(docs).collect():
        assert tuple(row[c] for c in quality.MEASURES[:5]) == by_hand(TEXTS[row.doc_id]), row


def test_a_bad_host_takes_its_good_pages_with_it_but_a_small_one_does_not(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "short", "bad") for i in range(200)] + [(1000, good, "bad"), (1001, good, "small"), (1002, "short", "small")]
    rows += [(2000 + i, good, f"h{i % 9}") for i in range(300)] + [(3000, good, None), (3000, good, None)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, source string, n_words long, kept string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1000 not in ids and 1001 in ids and ids.count(3000) == 2 and len(ids) == 303


def test_symbols_fail_a_document_and_count_against_its_host(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(1, good + " | * #", "a"), (2, good + " | * # $", "a")] + [(10 + i, good + " $$ ## %%", "junk") for i in range(200)]
    rows += [(1000, good, "junk")] + [(2000 + i, good, f"h{i % 9}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1, *range(2000, 2300)}
    assert quality.measure(docs).where("base_failed").count() == 0


def test_empty_table(spark):
    assert quality.keep_good(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
