import pytest

from tiffin.llm.settings import load_training_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_training_vocabulary(spark)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
