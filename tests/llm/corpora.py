"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
from hypothesis import strategies as st

from domicile.catalog import load_query_sql
from tests.support import to_multiset, make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba den tor mi lu ska ve ron pel qui za né fö sim tra wo gal chi".split()
_FUNCTION_WORDS = "the of and to a in is it by".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "Two words",
    "  it's   spaced\n\n\nout \r\n and THEY'LL  go.  ",
    "nul\x00byte \x0b\x0c \x1c\x1f x\x85 y  z  w　\nv",
    "naïve café é ́ ΟΔΟΣ. İstanbul 漢字かな。 😀👩‍👩‍👧 ½ ٣",
    "a<|endoftext|> <|endoftext|>  b <|startoftext|>c <|endof",
    "end.'s what?! a,b;c:d... 3.14, 1,000 x.y.z",
]

# Generate text dense in tokenizer delimiters, mixed with arbitrary characters.
_TRICKY_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2028\u3000.,!:'aZ1éΣ\u0301"]
_TRICKY_CHARS += ["'s", "<|endoftext|>", "the"]
TRICKY_TEXT = st.lists(
    st.sampled_from(_TRICKY_CHARS) | st.text(max_size=1), max_size=30
).map("".join)


def prose(seed, words=120):
    """Generate multiline text from sentences of synthetic words."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(min(words, rng.randint(5, 18)))
        ]
        words -= len(sentence)
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).rstrip()


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from texts, (doc_id, text) tuples or (doc_id, text, source) tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, source = (
            (*row, "site")[:3] if type(row) is tuple else (index, row, "site")
        )
        records.append(
            (doc_id, text, "en", source, None if text is None else len(text))
        )
    return make_df(spark, SCHEMA, records).repartition(num_partitions)


def make_edge_case_rows():
    """Return (doc_id, text, source) rows with nulls, duplicate rows and IDs, and one long text."""
    rows = [(n, text, "site") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, prose(20), "site")] * 2 + [
        (21, prose(21), None),
        (21, prose(22), "other"),
    ]
    rows += [(None, prose(23), "other"), (None, prose(24), None), (None, None, None)]
    return [*rows, (-5, prose(25), ""), (1 << 62, prose(26, 60_000), "site")]


def save(df, data_dir, table="documents"):
    df.write.parquet(str(Path(data_dir, f"{table}.parquet")))
    return str(data_dir)


def assert_agrees_with_sql(spark, query, data_dir, table="documents"):
    path = Path(data_dir, f"{table}.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
        expected = conn.sql(load_query_sql(query)).to_arrow_table()
    result = query(spark, data_dir)
    assert result.columns == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
