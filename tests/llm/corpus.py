"""Small, synthetic text corpora for tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import sort_rows

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü ve".split()
TOXIC_WORDS = "grobnik snarfle wazzork plonkard dweezil".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two WORDS",
    "ÀÉÎ straße İstanbul ΣΊΣΥΦΟΣ 中文 😀 é",
    "a  b  \nc\x1c d\x85 e\x0b f\x00g \ufeff",
    "it's  they'll\n\n  we've \r\n 12,345.6 <|endoftext|> ''s   ",
]
# Names that could collide with an operator's internal columns.
CONFLICTING_COLUMN_NAMES = (
    "document original words score fingerprint component_id secrets ids start end host tree cell"
    " shard rank length node place tail pieces toxic position part step layout mask may_repeat"
    " terms term query_id segment digest class_id prompt response template passage_id"
).split()


def prose(seed, words):
    """Generate text of ``words`` random words, in which short words repeat most often."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(tokens)


def insulting(seed, words):
    """Generate random text with three toxic words inserted."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        tokens.insert(rng.randrange(words), f"{toxic_word}!")
    return " ".join(tokens)


def table(spark, schema, records, clashing=True):
    """Create a three-partition DataFrame from tuples, adding conflicting columns if ``clashing``."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, record)) for record in records]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = (
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if clashing and name not in struct_type.names
    )
    return df.repartition(3).selectExpr("*", *extra_columns)


def documents(spark, texts, ids=None):
    """Create a documents DataFrame from texts, numbered from 0 unless ``ids`` is given."""
    return table(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )


def run_duckdb_sql(query, **tables):
    """Run a query over the given DataFrames in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sort_rows(connection.sql(query).fetchall())


def plan(df):
    """Return the physical plan as a string. After ``collect()``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    return any(name in plan(df) for name in ("Python", "Pandas", "Arrow"))
