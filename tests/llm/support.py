"""Helpers for building and checking small test corpora. All texts are synthetic."""

import json
import random
import re
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

from tests.support.rows import frame, collect_records

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"


def make_df(spark, schema, rows):
    """Create a DataFrame with multiple partitions from tuples."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return frame(
        spark, schema, [dict(zip(column_names, row)) for row in rows]
    ).repartition(3)


def make_documents(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` tuples."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [t if isinstance(t, tuple) else (n, t) for n, t in enumerate(texts)],
    )


def with_conflicting_columns(df, column_names):
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names.split()))


def column(rows, column_name, key="doc_id"):
    return {row[key]: row[column_name] for row in collect_records(rows)}


def collect_sorted_rows(rows, *column_names):
    """Collect the given columns as tuples in a deterministic order."""
    return sorted(
        (tuple(row[name] for name in column_names) for row in collect_records(rows)),
        key=json.dumps,
    )


def sort_rows(rows):
    return sorted(rows, key=json.dumps)


def random_text(seed, num_words, vocabulary_size=5000):
    """Generate random space-separated alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdfgklmnpr")
    return " ".join(
        f"wa{rng.randrange(vocabulary_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    """Run a SQL query on the corpus tables in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        cursor = connection.execute(query)
        return [
            dict(zip((field[0] for field in cursor.description), row))
            for row in cursor.fetchall()
        ]


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def brute_force_groups(texts, shingle_size, threshold_percent):
    """Map each id to the minimum id in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets, components = {
        n: shingles(text, shingle_size) for n, text in texts.items()
    }, {n: n for n in texts}
    for a, b in combinations(shingle_sets, 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if components[a] != components[b]
            else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                n: min_label if label == max_label else label
                for n, label in components.items()
            }
    return components


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
