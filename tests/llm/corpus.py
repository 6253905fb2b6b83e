"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support.rows import make_arrow_table, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
}

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka ri mo tu sen da lo pi na we".split(),
    "bb": "sch ung ver ei ach keit be zü ört ing".split(),
    "cc": "жи ло ра ну ско ве ти да мы ой".split(),
}


def prose(seed, words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_doc(doc_id, text, lang="aa", source="web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_docs_df(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [make_doc(*id_and_text) for id_and_text in enumerate(texts)],
    )


def make_edge_case_documents() -> list[dict]:
    """Return regular documents plus nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    regular_docs = [
        make_doc(n, prose(n, 80, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    return [
        *regular_docs,
        regular_docs[0],
        make_doc(1, prose("same id")),
        make_doc(None, prose("no id")),
        make_doc(101, None),
        make_doc(102, ""),
        make_doc(103, " \t\r\n"),
        make_doc(104, "12 + 34 = 46"),
        make_doc(105, prose("no labels"), None, None) | {"n_chars": None},
        make_doc(106, prose("long", 400_000)),
        make_doc(107, "a" * 200_000 + " " + "7" * 200_000),
        dict.fromkeys(regular_docs[0]),
    ]


def write_corpus(
    output_dir, documents=(), embeddings=(), pages=(), benchmark=()
) -> str:
    for (table, schema), rows in zip(
        TABLE_SCHEMAS.items(), (documents, embeddings, pages, benchmark)
    ):
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_column_by_id(df, column: str) -> list:
    """Collect `column` as a list ordered by the first column, which must hold unique IDs."""
    return (
        df.select(df.columns[0], column)
        .toArrow()
        .sort_by(df.columns[0])[column]
        .to_pylist()
    )
