"""Corpus fixtures for the job and pipeline tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import edge_case_rows

TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64()}
    | dict.fromkeys(["text", "lang", "source"], pa.string())
    | {"n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write a Parquet corpus. Omitted tables are empty and short rows are padded with nulls."""
    for name, types in TABLE_SCHEMAS.items():
        rows = [dict(zip(types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def corpus_of(tmp_path_factory):
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(corpus_of) -> str:
    lang_source_pairs = [("en", "b"), (None, None), ("de", "A")]
    return corpus_of(
        documents=[
            (*row, *lang_source_pairs[(row[0] or 0) % 3]) for row in edge_case_rows()
        ],
        labels=[(100, 0), (101, None), (104, 1), (106, 1), (106, 1), (None, 0)],
        benchmark=[(1, None), (2, ""), (None, "x")],
        embeddings=[
            (1, None, 1),
            (2, [1.0], None),
            (3, [1.0], 1),
            (3, [1.0], 1),
            (None, [1.0], 1),
        ],
        pages=[
            (1, None),
            (2, ""),
            (3, "a://com/de/"),
            (3, "a://com/de/"),
            (None, "://"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(corpus_of) -> str:
    return corpus_of()
