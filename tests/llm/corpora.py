"""Small test corpora. All text is synthetic."""

import random

from dialyield.sources.inputs import literal_table

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "salt",
    "size",
    "tokens",
    "spans",
    "score",
    "count",
    "row",
    "part",
    "ids",
)


def words(seed, count):
    """Generate ``count`` random words, with a different sequence for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyzé", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def make_edge_case_rows():
    """Return rows covering null, empty and very long texts, null ids, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, generate_text("no id", 70)),
        (None, None),
        (9004, generate_text("twice", 60)),
        (9004, generate_text("twice", 60)),
        (9005, generate_text("one", 60)),
        (9005, generate_text("another", 60)),
        (9006, generate_text("long", 150_000)),
        (9007, "z" * 200_000),
        (9008, "😀 中文 \x00 ﬁ"),
    ]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) rows, adding ``CONFLICTING_COLUMNS``."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    extra_fields = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    full_rows = [
        (i, text, None, "web", text and len(text) or None, *CONFLICTING_COLUMNS)
        for i, text in rows
    ]
    return literal_table(spark, full_rows, schema + extra_fields)


def sort_null_safe(rows):
    """Return the rows as tuples, sorted by ``repr`` so that nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
