"""Test helpers and small corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}
LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}
# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "row size key draw start taken slot shard window tokens words score label rank batch cell component_id "
    "item_id digest payload n_words n_tokens votes a.b flips lines version position code error chunk fault copies epoch"
).split()
# A synthetic benchmark question and synthetic insults.
QUESTION_TEMPLATE = "{0} walks {2} {3} to see {1} and then {4} rides another {5} {3} home. How far did {6} travel without {1}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 3, "km", "Tom", 12, "Tom")
INSULTS = ["grubwozzle", "snivelquax", "dunderjaw", "wezzyx"]


def split_words(text):
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, alphabet="abcdefghiklmnoprstu"):
    """Generate sentences totaling `num_words` random words, about a third of them short."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.choice((2, 3, 5, 6, 7, 8))))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def generate_toxic_text(seed, num_words=60):
    """Generate random sentences with three synthetic insults inserted."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(num_words), insult)
    return " ".join(words)


def table(spark, rows, schema):
    """Create a DataFrame from tuples, adding an extra column for every name that could collide."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if name not in schema
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def corpus(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    return table(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)


def collect_by_id(df, key="doc_id"):
    """Collect a DataFrame into a dict of rows keyed by ID."""
    return {row[key]: row for row in df.collect()}


def stored(data_dir, table_name):
    """Read a Parquet input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def assert_equals_sql(df, data_dir, table_name, sql):
    """Assert that the DataFrame has the same columns and rows as a DuckDB query over one input table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    sort_key = expected.column_names[0]
    assert df.columns == expected.column_names
    assert (
        df.toArrow().sort_by(sort_key).to_pylist()
        == expected.sort_by(sort_key).to_pylist()
    )


def assert_no_python_udfs(df):
    """Assert that the physical plan contains no Python UDFs."""
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
