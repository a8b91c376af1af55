import random
import re

from skein.llm import line_frequency, text_statistics
from tests.llm.samples import ODD, table, texts


def plain_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered)]


def test_counts_equal_a_plain_count():
    pick = random.Random(4)
    rows = [t for t in ODD if t] + ["".join(pick.choices(["a ", "b ", "c", "é#", "\n", "\x0b", "\u00a0"], k=60)) for _ in range(500)]
    for text in rows:
        assert text_statistics.text_counts(text.encode()) == plain_counts(text), text


def test_documents_made_of_shared_lines_are_rejected(spark):
    own = texts(12, seed=8)
    menu = "home about contact imprint terms privacy help search login register\n"
    rows = [(i, t, "h") for i, t in enumerate(own)] + [(100 + i, menu * 9 + own[i][:40], "h") for i in range(6)] + [(200 + i, menu + own[i], None) for i in range(3)]
    rows += [(300 + i, t, "h") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, kept int")
    got = {r.doc_id: r for r in line_frequency.judge(docs, most_docs=4).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(12)) and all(got[200 + i].kept for i in range(3))
    assert all(got[100 + i].frequent_words == 90 and not got[100 + i].kept for i in range(6))
    assert all(got[300 + i].base_failed for i, t in enumerate(ODD) if len((t or "").split()) < 50)
    # The shared lines are gone from every text, also from those that are kept.
    shared = line_frequency.judge(docs, most_docs=2).where("doc_id >= 100 and doc_id < 300").collect()
    assert all(r.text == (own[r.doc_id % 100][:40] if r.doc_id < 200 else own[r.doc_id % 100]) for r in shared)
    assert all(r.removed_lines == list(range(9 if r.doc_id < 200 else 1)) for r in shared)
    assert all(got[300 + i].text == t for i, t in enumerate(ODD))
    assert line_frequency.judge(docs.limit(0)).count() == 0


def test_rows_of_numbers_are_no_shared_line(spark):
    rows = [(i, "\n".join(f"{i}{k} {i * k}.5 {k}7" for k in range(30)), "h") for i in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all(r.frequent_words == 0 and r.kept for r in line_frequency.judge(docs, most_docs=4).collect())


def test_limit_grows_with_the_host(spark):
    line = "read more about this on our other pages"
    rows = [(1000 * h + i, f"{line}\nown {h} {i}" if i < 15 else f"own {h} {i}", f"h{h}") for h, n in ((1, 40), (2, 900), (3, 12)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # 15 documents of the first two hosts and 12 of the third hold the line; their limits are 10, 18 and 10.
    got = {r.doc_id: r.removed_lines for r in line_frequency.frequent_lines(docs, "source", 100).collect()}
    assert got == {1000 * h + i: [0] for h, n in ((1, 15), (3, 12)) for i in range(n)}
