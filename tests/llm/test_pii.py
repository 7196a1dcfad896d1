"""Test PII sanitisation against pure-Python reference code. All personal data is synthetic."""

import hashlib
import math
import random
import re

from reelkin.llm import queries
from reelkin.llm.pii import sanitise, sanitise_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    make_prose,
    with_clashing_columns,
)
from tests.tables import to_records

FRAGMENTS = [
    *(
        "a@b.example",
        "_x",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "é😀",
        "1",
        "007",
        "256",
    ),
    *(
        "192.0.2.1",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
        " and ",
    ),
]


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(match)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def identifiers(text):
    findings = [
        (kind, match)
        for kind, (pattern, is_valid) in PII_RULES.items()
        if {"email": "@", "ip": "."}.get(kind, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(findings, key=lambda finding: finding[1].start())


def test_identifiers_match_regex_reference(spark, run_query):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=60)) for seed in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "7" * 50_000, "1 " * 50_000, "a@b" + ".c" * 30_000]
    texts.append("é 192.0.2.1 " * 20_000)
    result_df = run_query(
        queries.personal_data_findings, documents=documents(spark, texts)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        expected = [
            f"{kind}:{m.start()}:{m.end()}" for kind, m in identifiers(text or "")
        ]
        row = rows_by_id[doc_id]
        assert re.findall(r"(?:email|ip|card|phone):\d+:\d+", row["spans"]) == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(expected).count(kind) for kind in PII_RULES
        )


def test_disclosing_terms_match_pmi_reference(spark):
    rng = random.Random(1)
    texts = []
    for seed in range(300):
        person_id = rng.randrange(25)
        name = f"Name{person_id if rng.random() < 0.8 else rng.randrange(25)}"
        ip_address = f"192.0.2.{person_id}" * (rng.random() < 0.8)
        texts += [f"{make_prose(seed, 10)} {name} {ip_address}"] * rng.choice(
            [1, 1, 1, 3]
        )
    terms = {text: set(re.findall(r"\w+", text.lower())) for text in texts}
    entities = {text: {match[0] for _, match in identifiers(text)} for text in texts}

    def discloses_entity(term, entity):
        texts_with_term = [text for text in texts if term in terms[text]]
        texts_with_both = [text for text in texts_with_term if entity in entities[text]]
        prior = sum(entity in entities[text] for text in texts) / len(texts)
        pmi = math.log(len(texts_with_both) / len(texts_with_term) / prior)
        return len(set(texts_with_both)) >= 2 and pmi >= 0.9 * -math.log(prior)

    rows_by_id = collect_by_id(sanitise(documents(spark, texts)))
    outcomes = set()
    for doc_id, text in enumerate(texts):
        words = re.finditer(r"\w+", text.lower())
        expected = [
            w.span()
            for w in words
            if any(discloses_entity(w[0], e) for e in entities[text])
        ]
        spans = [
            (s["start"], s["end"])
            for s in rows_by_id[doc_id]["pii"]
            if s["kind"] == "term"
        ]
        assert spans == expected
        outcomes.add((bool(entities[text]), "Name" in rows_by_id[doc_id]["text"]))
    assert outcomes == {(True, True), (True, False), (False, True)}


def test_generalises_or_removes_terms_and_preserves_clean_texts(spark, salted_joins):
    pii_texts = [
        f"Kardel Zyx, née {word}: zk@mail.example 😀" for word in ("one", "two", "six")
    ]
    duplicate_texts = ["Quill wrote from 192.0.2.7"] * 5
    clean_texts = [f"{make_prose(seed)} née" for seed in range(40)] + [
        "release 1.2.3 @home",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(
        sanitise(documents(spark, [*pii_texts, *duplicate_texts, *clean_texts]))
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in sorted(rows_by_id)] == [
        *(f"ka… [REMOVED], née {word}: [EMAIL] 😀" for word in ("one", "two", "six")),
        *["[REMOVED] wrote from [IP]"] * 5,
        *clean_texts,
    ]


def test_redacts_terms_for_single_text_entity_and_preserves_unrelated_words(spark):
    # The names, addresses and numbers are synthetic.
    filler = make_prose(0, 20)
    cases = {
        f"ulvarn {filler} Oddity {filler} ulvarn02@mail.example": (
            f"[REMOVED] {filler} Oddity {filler} [EMAIL]"
        ),
        "😀 Call Tardel on +1 202 555 0100 forthwith": "😀 Call ta… on [PHONE] forthwith",
    }
    duplicate_texts = [f"wexley {filler} 192.0.2.7"] * 100
    clean_texts = [f"Call on {filler} {seed}" for seed in range(200)]
    rows_by_id = collect_by_id(
        sanitise(documents(spark, [*cases, *duplicate_texts, *clean_texts]))
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in sorted(rows_by_id)] == [
        *cases.values(),
        *[f"[REMOVED] {filler} [IP]"] * 100,
        *clean_texts,
    ]


def test_masks_adjacent_identifiers(spark):
    valid_card = "4111111111111111"
    invalid_card = "4111111111111112"
    texts = [
        f"+1 (202) 555-0100 {valid_card} 192.0.2.1 x",
        f"{valid_card} or {invalid_card}",
    ]
    rows_by_id = collect_by_id(sanitise(documents(spark, texts)))
    assert [rows_by_id[i]["text"] for i in (0, 1)] == [
        "[PHONE] [CARD] [IP] x",
        f"[CARD] or {invalid_card}",
    ]
    kinds = [[span["kind"] for span in rows_by_id[i]["pii"]] for i in (0, 1)]
    assert kinds == [["embedded", "embedded", "ip"], ["card"]]


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    texts = ["call +1 202 555 0100", "call +1 202 555 0100", "a@b.example", None]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[1, 1, None, 1]), "pii", "copies"
    )
    sanitised_df = sanitise_texts(docs_df)
    assert sanitised_df.dtypes == docs_df.dtypes
    assert sorted(
        (row["text"] or "", row["doc_id"], row["pii"])
        for row in to_records(sanitised_df)
    ) == [
        ("", 1, "mine"),
        ("[EMAIL]", None, "mine"),
        *[("call [PHONE]", 1, "mine")] * 2,
    ]
    assert sanitise(documents(spark, [])).count() == 0
