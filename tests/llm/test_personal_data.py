"""Personal data by format and by context. All identifiers here are made up."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm.personal_data import KINDS, format_spans, personal_data, redact

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[int, int, str]]:
    out = []
    for kind in KINDS:
        for m in re.finditer(FORMATS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            checksum = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(digits[::-1]))
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from("a0123456789...@@- +()é_%"), max_size=60) | st.lists(st.sampled_from(
    ["4111 1111 1111 1111", "+1 (555) 555-0100", "10.0.0.1", "0300.1.1.1", "x@y.z", "@", ".", "é", "a@b", "-"])).map("".join))
def test_formats_equal_their_definitions(text):
    assert format_spans(text) == plain(text)


def test_contexts_reveal_identifiers_of_other_formats(spark):
    rows = [(k, f"please write to user{k}@mail.example today") for k in range(12)]
    rows += [(100 + k, f"please write to KEY{k}QQ77ZZ today") for k in range(3)]
    rows += [(200 + k, f"the model AB{k}00CC11DD sold well") for k in range(12)]
    found = {r.doc_id: [s.kind for s in r.found] for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == ["email"] for k in range(12))
    assert all(found[100 + k] == ["learned"] for k in range(3))
    assert all(found[200 + k] == [] for k in range(12))


def test_secrets_are_found_without_an_email_in_their_context(spark):
    rng = random.Random(3)
    secrets = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) + "7e" for _ in range(8)]  # made up for the test
    rows = [(k, f'é then token = "{s}" follows') for k, s in enumerate(secrets[:6])]
    rows += [(6, f"export API_KEY={secrets[6].upper()}"), (7, f"{{'password': 'x9!{secrets[7][:6]}'}}")]
    rows += [(100 + k, f"we sent it to the user{k}@mail.example of old") for k in range(12)]
    rows += [(200 + k, f"we sent it to the 123456789012{k:04} of old") for k in range(3)]
    rows += [(300 + k, "we sent it to the town of old") for k in range(60)]
    masked = {r.doc_id: r.text for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(masked[k] == 'é then token = "<learned>" follows' for k in range(6))
    assert masked[6] == "export API_KEY=<learned>" and masked[7] == "{'password': '<learned>'}"
    assert all(masked[k] == text for k, text in rows if k >= 200)


def test_odd_rows_and_redaction(spark, odd_docs, no_docs):
    assert personal_data(odd_docs).count() == len(ODD_TEXTS)
    assert personal_data(no_docs).count() == 0
    docs = spark.createDataFrame([(1, "é a@b.c, 10.0.0.1 end", 3), (2, None, 4), (3, "clean", 5)], "doc_id long, text string, found int")
    got = {r.doc_id: (r.text, r.found) for r in redact(docs.withColumnRenamed("found", "n")).withColumnRenamed("n", "found").collect()}
    assert got == {1: ("é <email>, <ip> end", 3), 2: (None, 4), 3: ("clean", 5)}
