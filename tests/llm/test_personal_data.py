"""All personal data in these texts is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from skein.llm import personal_data
from tests.llm.samples import ODD, table

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str, kind: str) -> list[tuple[int, int]]:
    def holds(found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True,
            "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    return [m.span() for m in re.finditer(BASE[kind], text or "") if holds(m[0])]


def test_spans_equal_a_plain_search(spark):
    pick = random.Random(5)
    parts = ["a@b.c", "x.y@m-1.example.com", "@", ".", "_d@e.f", "1.2.3.4", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (988) 555-2485", "+", "12", " ", "é", "😀", "-", "\n", "5500000000000004", "0"]
    rows = [*(t for t in ODD if len(t or "") < 5000), *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(1500))]
    for row in personal_data.find_entities(table(spark, rows)).collect():
        for kind in personal_data.KINDS:
            assert [(s.start, s.end) for s in row[kind]] == expected(rows[row.doc_id], kind), (kind, rows[row.doc_id])


def test_long_runs_are_searched_in_linear_time(spark):
    rows = ["a" * 2_000_000, "1" * 2_000_000, "a.b-" * 500_000, "a@b" + ".c" * 300_000]
    got = personal_data.find_entities(table(spark, rows)).orderBy("doc_id").collect()
    assert [len(r.email) for r in got] == [0, 0, 0, 1]


def test_words_that_give_an_entity_away(spark):
    common = "many people wrote about this common thing"
    rows = [f"{common} zanzibar jo@made.up {common}" for _ in range(4)] + [f"{common} {i}" for i in range(30)] + [None, ""]
    docs = table(spark, rows)
    found = personal_data.personal_data(docs).join(docs, "doc_id").select("*", personal_data.sanitised(F.col("text")).alias("clean")).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    assert found[0].clean == f"{common}  [EMAIL] {common}"
    assert [t.action for t in found[0].terms] == ["remove"]
    assert found[10].clean == rows[10] and found[-2].clean is None
    assert personal_data.personal_data(table(spark, [])).count() == 0


def test_revealing_words_go_far_from_the_entity_too(spark):
    far = "many people wrote about this common thing " * 3
    rows = [f"Zanzibar {far}zanzibar zanzibar@made.up {far}"] * 4 + [f"Zanzibar {far * 2}zanzibar@made.up"] + [f"{far}{i}" for i in range(30)]
    docs = table(spark, rows)
    found = personal_data.personal_data(docs).join(docs, "doc_id").select("doc_id", personal_data.sanitised(F.col("text")).alias("clean"))
    clean = {r.doc_id: r.clean for r in found.collect()}
    # Near the entity in 4 of the 5 documents that hold both, out of 35: 0.89 of its information, so generalised.
    assert clean[0] == f"[WORD] {far}[WORD] [EMAIL] {far}" and clean[4] == f"[WORD] {far * 2}[EMAIL]"
