"""Test secret scanning against Python regexes and a brute-force comparison of all span pairs.

All credentials and hosts in this file are fake.
"""

import random
import re

from dialyield.llm.credentials import COMPLEMENTS, scan_secrets
from tests.llm.corpora import make_documents_df, sort_null_safe, make_edge_case_rows
from tests.support import to_records

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "MadeUp0Key/" * 4
STRONG_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def strong_spans(text):
    matches = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_strong_spans_use_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "😀",
        "é",
        " ",
        "\n\n",
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        '": "',
        "0123abcd",
        "AKIA",
        ACCESS,
        "xy",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(150)]
    rows += [
        *make_edge_case_rows(),
        (None, ACCESS),
        (7, ACCESS),
        (7, ACCESS),
        (200, "a" * 100_000),
        (201, f"{ACCESS} " * 3000),
    ]
    results = to_records(scan_secrets(make_documents_df(spark, rows)))
    actual = [
        (
            r["doc_id"],
            [(s["kind"], s["start"], s["end"]) for s in r["spans"] if not s["weak"]],
        )
        for r in results
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        (i, strong_spans(text)) for i, text in rows
    )


def test_weak_candidates_require_complementary_role_in_scope(spark):
    cases = {
        "pwd=abc123": [],
        "user=ana host=db.test": [],
        OPAQUE: [],
        "user=ana\npwd=abc123": ["account", "short_secret"],
        "user=ana\n\npwd=abc123": [],
        "user=ana\n[other]\npwd=abc123": [],
        f"{ACCESS} {OPAQUE}": ["access", "opaque_key"],
        "https://ana:abc123@db.test/x": ["url_password", "endpoint"],
        "see https://db.test/x": [],
        "host=db.test password=long-enough-value": ["endpoint", "assign"],
        f"user=ana{' ' * 200}pwd=abc123": ["account", "short_secret"],
        f"user=ana{' ' * 201}pwd=abc123": [],
    }
    results = to_records(
        scan_secrets(make_documents_df(spark, enumerate(cases))).orderBy("doc_id")
    )
    assert (
        dict(zip(cases, ([s["kind"] for s in row["spans"]] for row in results)))
        == cases
    )


def test_binned_join_matches_brute_force(spark):
    rng = random.Random(1)
    max_distance = 7
    rows = []
    expected = []
    snippets = {
        "identifier": "user=ana",
        "secret": "pwd=" + "x" * 20,
        "endpoint": "host=db",
    }
    for doc_id in range(40):
        text, spans = "", []
        for role in rng.choices(list(snippets), k=12):
            text += " " * rng.randint(1, 12)
            spans.append((role, len(text), len(text := text + snippets[role])))
        rows.append((doc_id, text))
        expected.append(
            [
                (role, start, end)
                for role, start, end in spans
                if any(
                    r in COMPLEMENTS[role]
                    and s - max_distance <= end
                    and start <= e + max_distance
                    for r, s, e in spans
                )
            ]
        )
    results = to_records(
        scan_secrets(make_documents_df(spark, rows), max_distance).orderBy("doc_id")
    )
    assert [
        [(s["role"], s["start"], s["end"]) for s in row["spans"]] for row in results
    ] == expected


def test_empty_input(spark):
    assert to_records(scan_secrets(make_documents_df(spark, []))) == []
