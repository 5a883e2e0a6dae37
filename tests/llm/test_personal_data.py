"""Test PII patterns, belief propagation and masking. All names and numbers are fake."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialyield.llm.personal_data import (
    MIN_PROBABILITY,
    default_model,
    find_personal_data,
    fit_personal_data,
    mask_personal_data,
    detect_spans,
)
from dialyield.llm.pii_examples import generate_examples
from dialyield.llm.skip_chain import UNKNOWN, Graph, SkipChainCrf
from dialyield.sources.inputs import literal_table
from tests.llm.corpora import make_documents_df, sort_null_safe, make_edge_case_rows
from tests.support import to_records, to_sorted_tuples

CARD_NUMBER = "4111111111111111"


def passes_luhn(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


PATTERNS = (
    (
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
)


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def spans_of(*texts, model=None):
    return detect_spans(
        pa.array(texts, pa.string()), model or default_model(), MIN_PROBABILITY
    ).to_pylist()


def get_model_only_spans(text, model=None):
    return [
        (s["kind"], text[s["start"] : s["end"]])
        for s in spans_of(text, model=model)[0]
        if not s["by_pattern"]
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "1",
        "256",
        "007",
        ".1.2",
        " ",
        "-",
        "+1",
        "(",
        "😀",
        "é",
        CARD_NUMBER,
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=3)
)
def test_pattern_spans_match_reference_regexes(texts):
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["by_pattern"]]
        for spans in spans_of(*texts)
    ]
    assert actual == [plain_spans(text) for text in texts]


@pytest.mark.parametrize(
    "skips, tolerance",
    [([[1], [3]], 1e-4), ([[0, 1], [2, 3]], 0.05)],
    ids=["tree", "loop"],
)
def test_marginals_match_exact_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    keys = np.arange(1, 5, dtype=np.uint64)
    model = SkipChainCrf(
        keys,
        *(
            rng.normal(0, 0.7, shape).astype(np.float32)
            for shape in ((4, 3), (2, 3, 3))
        ),
    )
    graph = Graph(
        keys[None],
        np.array([UNKNOWN] * 3 + [2]),
        np.array([[0, 1], [1, 2]]),
        np.array(skips),
    )
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), range(3), range(3), [2])):
        edge_potentials = [
            t[labels[a], labels[b]].prod()
            for t, (a, b) in zip(model.tables(), (graph.chain, graph.skips))
        ]
        exact[range(4), labels] += np.exp(
            model.weights[range(4), labels].sum()
        ) * np.prod(edge_potentials)
    assert model.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_label_propagates_to_distant_mentions():
    ambiguous_text = "Lindqvist came by. The lab in Oslo was shut. " * 40
    assert get_model_only_spans(ambiguous_text) == []
    assert (
        get_model_only_spans(ambiguous_text + "We thanked Dr. Lindqvist.")
        == [("name", "Lindqvist")] * 41
    )
    assert get_model_only_spans(
        "Write to jo.quist@mail.example today. Example: later Quist left."
    ) == [("name", "Quist")]
    assert get_model_only_spans(
        "Call +1 (202) 555-0142, or just 555-0142. Part 777-1234 is gone."
    ) == [("phone", "555-0142")]
    assert get_model_only_spans(
        "Paid with 4012888888881881. It ends with 1881, not 1234."
    ) == [("card", "1881")]


@pytest.mark.parametrize(
    "name, again",
    [
        ("Lindqvist", "lindqvist"),
        ("Li", "Li"),
        ("Li", "li"),
        ("Şahin", "Şahin"),
        ("Şahin", "şahin"),
        ("İnce", "ince"),
        ("Öberg", "öberg"),
        ("Παππάς", "παππάς"),
        ("Ẩn", "ẩn"),
        ("Eva Quist", "eva quist"),
    ],
)
def test_detects_repeated_name_regardless_of_case_length_and_script(name, again):
    second_clause = f"and later {again} left for Oslo."
    assert get_model_only_spans(f"We met Dr. {name} there, {second_clause}") == [
        ("name", name),
        ("name", again),
    ]
    assert spans_of(f"We met Dr. {name} there", second_clause)[1] == []


def test_labels_do_not_propagate_across_documents():
    assert [
        len(spans)
        for spans in spans_of(
            "We met Dr. Lindqvist", "Lindqvist left", "Ask Dr.", "Oslo"
        )
    ] == [1, 0, 0, 0]


def test_precision_and_recall_on_held_out_examples():
    examples = generate_examples(300, seed=2)
    predicted, expected = set(), set()
    for row, ((_, annotations), spans) in enumerate(
        zip(examples, spans_of(*(text for text, _ in examples)))
    ):
        pattern_offsets = {
            pos for s in spans if s["by_pattern"] for pos in range(s["start"], s["end"])
        }
        predicted |= {
            (row, pos)
            for s in spans
            for pos in range(s["start"], s["end"])
            if pos not in pattern_offsets
        }
        expected |= {
            (row, pos)
            for _, start, end in annotations
            for pos in range(start, end)
            if pos not in pattern_offsets
        }
    assert len(predicted & expected) > 0.9 * len(predicted)
    assert len(predicted & expected) > 0.8 * len(expected)


def test_sample_documents_without_pattern_matches_have_no_spans(sample_tables):
    texts = pq.read_table(f"{sample_tables}/documents.parquet")["text"].to_pylist()
    assert [
        spans
        for spans in spans_of(*texts)
        if spans and not any(s["by_pattern"] for s in spans)
    ] == []


def test_learns_new_context_cue_from_annotated_texts(spark):
    name_span = {"kind": "name", "start": 12, "end": 17}
    rows = [
        (f"{letter}ew patient {letter.upper()}ovak rests", [name_span])
        for letter in "bcdfghjklmnp"
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_personal_data(literal_table(spark, [*rows, (None, None)], schema))
    text = "our patient Weller is well, and Weller may go"
    assert (get_model_only_spans(text), get_model_only_spans(text, model)) == (
        [],
        [("name", "Weller")] * 2,
    )


def test_detection_and_masking_on_edge_case_rows(spark):
    text = f"😀 Mrs Quist, 10.0.0.1@mail.example, paid {CARD_NUMBER}. Thanks, Quist!"
    adversarial_rows = [
        (2, "a" * 300_000 + " @"),
        (3, "1" * 300_000 + ".2.3.4"),
        (4, "The " * 50_000),
    ]
    docs_df = make_documents_df(
        spark, [(1, text), *adversarial_rows, *make_edge_case_rows()]
    )
    counts = [
        (row["doc_id"], len(row["spans"]))
        for row in to_records(find_personal_data(docs_df))
    ]
    assert sort_null_safe(counts) == sort_null_safe(
        [(1, 5), *((i, 0) for i, _ in [*adversarial_rows, *make_edge_case_rows()])]
    )
    masked_df = mask_personal_data(docs_df)
    expected = [
        (1, "😀 Mrs [NAME], [EMAIL], paid [CARD]. Thanks, [NAME]!"),
        *adversarial_rows,
        *make_edge_case_rows(),
    ]
    assert masked_df.columns == docs_df.columns
    assert sort_null_safe(
        to_sorted_tuples(masked_df, "doc_id", "text")
    ) == sort_null_safe(expected)


def test_masks_card_number_adjacent_to_ip_address(spark):
    masked_df = mask_personal_data(
        make_documents_df(spark, [(1, f"from 10.0.0.12 {CARD_NUMBER}")])
    )
    assert to_sorted_tuples(masked_df, "text") == [("from [IP] [CARD]",)]


def test_empty_input(spark):
    assert (
        to_records(find_personal_data(mask_personal_data(make_documents_df(spark, []))))
        == []
    )
