"""Fixtures for the corpus operators. TOKENIZER_DIR is the directory containing tokenizer files."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kerbline.llm import jobs
from kerbline.llm.vocabulary import DEFAULT_FILE, load_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def quality_model(spark, medium_dir):
    return jobs.quality_model(spark, medium_dir)


@pytest.fixture(scope="session")
def language_model(spark, medium_dir):
    return jobs.language_model(spark, medium_dir)
