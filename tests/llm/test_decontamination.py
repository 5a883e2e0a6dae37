"""Test template-based decontamination on synthetic benchmark questions."""

from dialyield.llm.decontamination import drop_contaminated, find_contamination
from dialyield.llm.grouping import BROADCAST_ROWS
from dialyield.sources.inputs import literal_table
from tests.llm.corpora import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_records, session_settings, to_sorted_tuples

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} apples there. Then {} gives some of them to {} and "
    "walks home. How far has {} walked when {} eats the last one?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", 3, "km", 12, "Anna", "Ben", "Anna", "Ben"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "what is the square root of 81"),
    (3, "Yes or no"),
    (4, None),
    (5, ""),
    (6, "1 1 2 3 5 8 13 21 34 55"),
    (None, generate_text("item", 30)),
]
CONTAMINATED_DOCS = {
    1: f"{generate_text(1, 40)} {ORIGINAL_QUESTION} {generate_text(2, 40)}",
    2: QUESTION_TEMPLATE.format(
        "Zoé", "2.5", "miles", "seven", "Zoé", "Omar", "Zoé", "Omar"
    ),
    3: ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
    4: ORIGINAL_QUESTION.title(),
    5: ORIGINAL_QUESTION.replace("some of", "some few of"),
    6: "Tell me: What is the square root of 1,024?",
    7: "so 1 1 2 3 5 8 13 21 34 55 it goes",
    None: generate_text("item", 30),
}
CLEAN_DOCS = {
    11: QUESTION_TEMPLATE.format("Ida", 3, "km", 12, "Jon", "Kai", "Lea", "Max"),
    12: "Anna walks 3 km to the market and back.",
    13: "4 4 6 7 9 10 12 14 15 17",
    14: "Yes or no",
    1: generate_text("shares an id with a leak", 30),
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, items, "item_id long, text string")


def compute_overlap_metrics(spark, items, docs, *columns):
    matches_df = find_contamination(
        make_documents_df(spark, docs.items()),
        make_benchmark_df(spark, [*items.items()]),
    )
    return {
        (row["doc_id"], row["item_id"]): tuple(row[column] for column in columns)
        for row in to_records(matches_df)
    }


def test_detects_copies_with_consistent_slot_substitutions(spark):
    docs_df = make_documents_df(
        spark,
        [
            *CONTAMINATED_DOCS.items(),
            *CONTAMINATED_DOCS.items(),
            *CLEAN_DOCS.items(),
            *make_edge_case_rows(),
        ],
    )
    matches = to_records(find_contamination(docs_df, make_benchmark_df(spark)))
    expected_pairs = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 2),
        (7, 6),
        (None, None),
    ]
    assert sort_null_safe(
        (row["doc_id"], row["item_id"]) for row in matches
    ) == sort_null_safe(expected_pairs)
    by_id = {row["doc_id"]: row for row in matches}
    assert [
        by_id[1][column] for column in ("start_token", "coverage", "n_changed_slots")
    ] == [40, 1.0, 0]
    assert [
        by_id[2][column]
        for column in ("coverage", "n_changed_slots", "slot_consistency")
    ] == [1.0, 8, 1.0]


def test_drop_contaminated_preserves_clean_rows_with_broadcast_disabled(spark):
    clean_rows = [
        *CLEAN_DOCS.items(),
        *((i, text and text[:5000]) for i, text in make_edge_case_rows()),
    ]
    docs_df = make_documents_df(spark, [*CONTAMINATED_DOCS.items(), *clean_rows])
    with session_settings(
        spark, {BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual = to_sorted_tuples(drop_contaminated(docs_df, make_benchmark_df(spark)))
    assert actual == to_sorted_tuples(make_documents_df(spark, clean_rows))


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    speed_template = (
        "{} drives {} km in {} hours and {} drives {} km in {} hours. Who is faster?"
    )
    old_values, new_values = (
        " ".join(map(str, range(start, start + 30))) for start in (100, 200)
    )
    items = {
        1: speed_template.format("Tom", 60, 2, "Ann", 90, 3),
        2: f"find the median of these: {old_values}",
        3: f"{old_values} are to be sorted",
        4: "What is 12 times 7?",
        5: f"7 8 9 plus {old_values}",
    }
    docs = {
        1: speed_template.format("Sam", 80, 4, "Eva", 50, 5),
        2: f"1 2 find the median of these: {new_values} 3 4",
        3: f"1 2 {new_values} are to be sorted 3 4",
        4: "so: What is 31 times 9?",
        5: f"1 2 3 4 5 plus {new_values} 6",
        6: "Sam swims 80 m in 4 minutes but Eva runs 50 m in 5 minutes. Who is slower?",
        7: new_values,
    }
    assert compute_overlap_metrics(
        spark, items, docs, "start_token", "coverage", "n_changed_slots"
    ) == {
        (1, 1): (0, 1.0, 6),
        (2, 2): (2, 1.0, 30),
        (3, 3): (2, 1.0, 30),
        (4, 4): (1, 1.0, 2),
        (5, 5): (2, 1.0, 33),
    }


def test_detects_copies_with_added_capitalisation(spark):
    items = {
        1: "what is the square root of 81",
        2: "who wrote the music for the first lion king film in the nineties",
        3: "add 1 2 3 4 5 6 and 7 8 9",
    }
    docs = {
        1: "What is the square root of 81?",
        2: "Who wrote the music for the first Lion King film in the nineties?",
        3: "What Is The Square Root Of 64?",
        4: "Add 11 12 13 14 15 16 and 17 18 19.",
        5: "Where is the Town Hall of 1881?",
    }
    assert compute_overlap_metrics(
        spark, items, docs, "coverage", "n_changed_slots"
    ) == {
        (1, 1): (1.0, 0),
        (2, 2): (1.0, 0),
        (3, 1): (1.0, 1),
        (4, 3): (1.0, 9),
    }


def test_repetitive_template_is_aligned_at_best_offset(spark):
    premise_template = "{} has 3 apples. {} has 5 apples. {} has 7 apples. "
    question_template = premise_template + "How many apples do {} and {} have together?"
    seating_template = "{} sat beside {}, {} sat beside {}, {} sat beside {}."
    items = {
        1: question_template.format("Anna", "Ben", "Carl", "Ben", "Carl"),
        2: seating_template.format("Uma", "Vic", "Vic", "Wes", "Wes", "Uma"),
    }
    docs = {
        1: items[1],
        2: question_template.format("Zoe", "Max", "Ida", "Max", "Ida"),
        3: premise_template.format("Abe", "Ada", "Al") + items[1],
        4: "Abe sat beside Ada. " + items[2],
        5: "Abe sat beside Ada. "
        + seating_template.format("Kai", "Lea", "Lea", "Max", "Max", "Kai"),
        6: question_template.format("Zoe", "Max", "Ida", "Jon", "Kai"),
    }
    assert compute_overlap_metrics(
        spark, items, docs, "start_token", "coverage", "slot_consistency"
    ) == {
        (1, 1): (0, 1.0, 1.0),
        (2, 1): (0, 1.0, 1.0),
        (3, 1): (12, 1.0, 1.0),
        (4, 2): (4, 1.0, 1.0),
        (5, 2): (4, 1.0, 1.0),
    }


def test_empty_inputs(spark):
    assert (
        to_records(
            find_contamination(make_documents_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    assert (
        to_records(
            find_contamination(
                make_documents_df(spark, CONTAMINATED_DOCS.items()),
                make_benchmark_df(spark, []),
            )
        )
        == []
    )
