import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gigatlas.llm import jobs
from tests.llm.corpora import EDGE_CASE_SCHEMA, EDGE_CASE_ROWS
from tests.support import make_df


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return :data:`~tests.llm.corpora.EDGE_CASE_ROWS` as a Parquet-backed DataFrame."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id < 0")


@pytest.fixture(scope="session")
def edited_dir(data_dir, tmp_path_factory):
    """Build a dataset of the documents and labels plus synthetic near-duplicates of long texts."""
    folder = tmp_path_factory.mktemp("edited")
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    near_duplicates = [
        {**doc, "doc_id": doc["doc_id"] + 10**9, "text": f"{doc['text']} The end."}
        for doc in docs.to_pylist()
        if doc["n_chars"] > 8_000
    ]
    combined = pa.concat_tables(
        [docs, pa.Table.from_pylist(near_duplicates, docs.schema)]
    )
    pq.write_table(combined, folder / "documents.parquet")
    (folder / "labels.parquet").symlink_to(f"{data_dir}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def byte_bpe():
    return jobs.tokenizer_file(jobs.BYTE_BPE)


@pytest.fixture(scope="session")
def library_ids(byte_bpe):
    """Return a function that computes reference token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
