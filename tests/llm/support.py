"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from rowkeep.session import from_records

# Column names used internally by the operators that could collide with a caller's columns.
INTERNAL_COLUMN_NAMES = (
    "variant",
    "position",
    "bucket",
    "name",
    "value",
    "data",
    "shard",
    "row",
    "group",
    "size",
    "_0",
    "a.b",
)


def make_docs(spark, rows, schema="doc_id long, text string"):
    return from_records(spark, rows, schema).repartition(3)


def with_conflicting_columns(df, *output_columns):
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_input_columns_preserved(rows):
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def make_words(
    seed, count, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zu")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count, **kwargs):
    return " ".join(make_words(seed, count, **kwargs))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
