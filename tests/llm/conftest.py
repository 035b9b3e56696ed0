"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.llm.corpus import physical_plan
from tillstock.llm.queries import TOKENIZER
from tillstock.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that gets a full text's token ids directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
