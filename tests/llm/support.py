"""Synthetic text and reference implementations shared by the corpus operator tests."""

import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa

from pacewright.sources.tables import resolve_table_path

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_FUNCTION_WORDS = "the of and to a in is that it for was on".split()
_SYLLABLES = "ka lo mi ru ne sa to vi pe du".split()

# Covers null and blank text, unusual whitespace, control characters and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "one  TWO",
    "a\x00b \x1c c\x85d\xa0e\u2028f",
    "İstanbul ÉCOLE école ΑΣ 漢字 かな \U0001f600 e\u0301",
    "x" * 70_000,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences with realistic rates of function words, capitals and periods."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else pseudoword
        words.append(
            (word.capitalize() if position % 12 == 0 else word)
            + "." * (position % 12 == 11)
        )
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def documents(spark, texts, ids=None, **columns):
    """Build a documents DataFrame in three partitions. Extra ``columns`` are lists of strings."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    defaults = {"lang": ["en"] * len(texts), "source": ["web"] * len(texts)}
    for name, values in (defaults | columns).items():
        arrays[name] = pa.array(values, pa.string())
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def with_clashing_columns(df):
    """Add columns that collide with operators' output or internal columns, plus a dotted name."""
    column_names = (
        "score spans kept size words node row key rule shard id document pool copies fields"
        " carried_0 n_tokens token_ids component_id host found n_words a.b"
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names.split()))


def label_connected_components(ids, is_linked) -> list:
    """Label each row with the minimum ID in its connected component, using flood fill.

    ``is_linked`` takes two row indices and returns whether an edge connects them.
    """
    labels = [None] * len(ids)
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        frontier = [start] if labels[start] is None else []
        while frontier:
            node = frontier.pop()
            if labels[node] is None:
                labels[node] = ids[start]
                frontier += [
                    i
                    for i in range(len(ids))
                    if labels[i] is None and is_linked(node, i)
                ]
    return labels


def run_duckdb(query: str, data_dir: str | None = None, **dataframes) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` or the given DataFrames."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda x: zlib.crc32(x.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages") if data_dir else ():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{resolve_table_path(data_dir, name)}'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table().to_pylist()
