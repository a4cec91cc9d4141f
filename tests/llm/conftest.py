import pytest
from tokenizers import Tokenizer

from contactweave.llm.encoding import Encoder, resolve_tokenizer_path
from contactweave.llm.queries import TOKENIZER_FILENAME
from contactweave.session import settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Keep even small inputs spread over multiple partitions to exercise partition boundaries."""
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, partition_conf):
        yield


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark, resolve_tokenizer_path(TOKENIZER_FILENAME))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes a text's reference token ids directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
