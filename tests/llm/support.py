"""Small synthetic corpora and helpers for the tests."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "word",
    "\ufeffÉé 😀\x00 İß\u00a0x",
    "!?" * 50,
]

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def random_text(seed, num_words):
    """Generate a list of random words with few duplicates."""
    rng = Random(seed)
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def sentence(seed, num_words):
    return " ".join(random_text(seed, num_words))


def documents(spark, texts):
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def write_tables(data_dir, texts=(), **tables):
    """Write ``texts`` as the documents table, plus any other tables, and return the directory.

    Short rows are padded with nulls.
    """
    for name, rows in {"documents": list(enumerate(texts)), **tables}.items():
        records = [dict(zip(SCHEMAS[name], row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir, name):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def read_sample_texts(data_dir):
    return [row[1] for row in read_sample_rows(data_dir, "documents")]


def collect_sorted(df):
    """Collect the rows sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def column_values(df, column):
    return [row[column] for row in collect_sorted(df)]


def digest(text):
    return sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
