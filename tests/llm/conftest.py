import pytest

from fleetmotion.llm import plans
from fleetmotion.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_dirs) -> str:
    return data_dirs["sf0.01"]


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return read_vocabulary(plans.COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> bytes:
    return read_vocabulary(plans.PACKING_TOKENIZER)
