"""Small synthetic corpora and helpers for the tests."""

import random
import string

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their own intermediate columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key key_0 found_0 fields_0 row_0 hits_0 removal_0 template_0 prediction_0 _lookup_key_0".split(),
    *"node count body copies host vector digest size payload range place capture sort_key component".split(),
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "12345 !?",
    "\0 nul \0",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é  x y\x1cz\x85",
    "日本語のテキスト 😀👍🏽 \U0010ffff",
]


def generate_text(seed, n_words, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def numbered(texts, start_id=0):
    return list(enumerate(texts, start_id))


def make_edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    duplicate_id_rows = [(7000, generate_text("twice", 60))] * 2 + [
        (7001, generate_text("a", 50)),
        (7001, generate_text("b", 50)),
    ]
    null_id_rows = [
        (None, generate_text("c", 50)),
        (None, generate_text("d", 50)),
        (None, None),
    ]
    return [
        *numbered(EDGE_CASE_TEXTS, 5000),
        (-(2**62), generate_text("long", 60_000)),
        *duplicate_id_rows,
        *null_id_rows,
    ]


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_and_check_conflicting_columns(df):
    """Collect the rows, asserting that names are unique and the :func:`add_conflicting_columns` columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def compute_component_ids(ids, edges):
    """Return the minimum id in each row's connected component. Edges are pairs of zero-based row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
